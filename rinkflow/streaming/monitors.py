"""Incremental metrics on incoming responses. Each batch recomputes only the affected groups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rinkflow.functions.hockey import is_finished
from rinkflow.functions.times import truncate_to_hour
from rinkflow.operators.reshape import aggregate, union_all
from rinkflow.operators.sequences import CHUNK_ROWS, ChunkedWindow, lag_row
from rinkflow.plans.derived.betting import listed_prices
from rinkflow.sources.responses import IS_SUCCESSFUL, decode, parse_valid_documents
from rinkflow.specs import BETTING_LINES, Layout, game_range_layout
from rinkflow.streaming.incremental import IncrementalTable, touched_groups
from rinkflow.warehouse import Warehouse

LINE_KEY = ("partner_id", "game_id", "side", "market", "qualifier")

# Arrival time column -> (response schema, predicate that the response has the required data).
READINESS_CHECKS = {
    "plays_at": ("plays array<struct<>>", "array_size(doc.plays) > 0"),
    "shifts_at": ("data array<struct<>>", "array_size(doc.data) > 0"),
    "boxscore_at": ("gameState string", is_finished("doc.gameState")),
}


class FeedHealthMonitor(IncrementalTable):
    """Track response counts, failures and volume per feed and fetch hour."""

    def __init__(self, responses: DataFrame, warehouse: Warehouse):
        metrics_df = decode(responses).selectExpr(
            "source_table",
            "response_id",
            "feed",
            f"{truncate_to_hour('fetched_at')} AS window_start",
            "trunc(date(fetched_at), 'month') AS month",
            f"coalesce({IS_SUCCESSFUL}, false) AS answered",
            "doc IS NOT NULL AS decoded",
            "coalesce(octet_length(body), 0) AS body_bytes",
        )
        super().__init__(warehouse, "feed_health", metrics_df)
        self.table = warehouse.table(
            "feed_health", Layout("month", sort_by=("window_start",))
        )

    def merge(self, batch: DataFrame, log: DataFrame) -> None:
        group_key = ["month", "feed", "window_start"]
        months = self.table.partitions_of(batch)
        responses = touched_groups(
            log.filter(col("month").isin(months)), batch, group_key
        )
        hourly_df = aggregate(
            responses.drop("batch").distinct(),
            group_key,
            responses="count(*)",
            failed="count_if(NOT answered)",
            undecodable="count_if(answered AND NOT decoded)",
            body_bytes="sum(body_bytes)",
        )
        self.table.replace_groups(batch.select(group_key).distinct(), hourly_df)

    def read(self) -> DataFrame:
        return self.table.read().drop("month")


class GameReadinessMonitor(IncrementalTable):
    """Track when a game's plays, shifts and final boxscore first arrive, and when all are ready."""

    def __init__(
        self,
        plays: DataFrame,
        shifts: DataFrame,
        boxscores: DataFrame,
        warehouse: Warehouse,
    ):
        arrival_dfs = []
        for responses, column in zip((plays, shifts, boxscores), READINESS_CHECKS):
            fields, has_data = READINESS_CHECKS[column]
            time_exprs = (
                f"{'fetched_at' if name == column else 'NULL'} AS {name}"
                for name in READINESS_CHECKS
            )
            documents = parse_valid_documents(responses, fields).filter(has_data)
            arrival_dfs.append(documents.selectExpr("game_id", *time_exprs))
        super().__init__(warehouse, "game_readiness", union_all(arrival_dfs))
        self.table = warehouse.table(
            "game_readiness", game_range_layout(sort_by=("game_id",))
        )

    def merge(self, batch: DataFrame, log: DataFrame) -> None:
        arrivals_df = batch.drop("batch")
        if self.table.version:
            target_df = self.table.read(partitions=self.table.partitions_of(batch))
            existing_df = touched_groups(target_df, batch, ["game_id"])
            arrivals_df = arrivals_df.unionByName(existing_df.drop("ready_at"))
        min_exprs = {column: f"min({column})" for column in READINESS_CHECKS}
        earliest_df = aggregate(arrivals_df, ["game_id"], **min_exprs)
        is_complete = " AND ".join(
            f"{column} IS NOT NULL" for column in READINESS_CHECKS
        )
        ready_at = f"IF({is_complete}, greatest({', '.join(READINESS_CHECKS)}), NULL) AS ready_at"
        game_ids = batch.select("game_id").distinct()
        self.table.replace_groups(game_ids, earliest_df.selectExpr("*", ready_at))

    def read(self) -> DataFrame:
        return self.table.read()


class LineMovementMonitor(IncrementalTable):
    """Track each betting line's first price, last price and number of price changes.

    A late-arriving or revised quote can fall between two existing ones, so quotes are also upserted
    into the betting lines table, and the moves are recomputed from it.
    """

    def __init__(self, responses: DataFrame, warehouse: Warehouse):
        super().__init__(
            warehouse, "line_moves", listed_prices(responses.filter("feed = 'odds'"))
        )
        self.quotes = warehouse.keyed(BETTING_LINES)
        self.table = warehouse.table(
            "line_moves", game_range_layout(sort_by=("game_id",))
        )

    def merge(self, batch: DataFrame, log: DataFrame) -> None:
        self.quotes.upsert(batch)
        quotes = self.quotes.files.read(
            partitions=self.quotes.files.partitions_of(batch)
        )
        moves = summarise_line_moves(touched_groups(quotes, batch, ["game_id"]))
        self.table.replace_groups(batch.select("game_id").distinct(), moves)

    def read(self) -> DataFrame:
        return self.table.read()


def summarise_line_moves(lines: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Summarise price changes per betting line, ignoring quotes with a null or zero price."""
    quotes = lines.filter("price != 0").select(*LINE_KEY, "quoted_at", "price")
    window = ChunkedWindow(quotes, LINE_KEY, ["quoted_at"], chunk_rows)
    return aggregate(
        window.look_back(quotes, previous=lag_row("price")),
        LINE_KEY,
        quotes="count(*)",
        moves="count_if(price != previous.price)",
        first_price="min_by(price, quoted_at)",
        last_price="max_by(price, quoted_at)",
        last_quoted_at="max(quoted_at)",
    )
