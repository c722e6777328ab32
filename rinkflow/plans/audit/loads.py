"""Audit reports for the play and shift loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from rinkflow.defaults import CURRENT_SEASON
from rinkflow.folders import ScratchStore
from rinkflow.functions.documents import element_count
from rinkflow.operators.constraints import violates_constraints, find_violations
from rinkflow.operators.reshape import aggregate, explode_variants, union_all
from rinkflow.plans.ingest.loader import Loader
from rinkflow.plans.ingest.plays import PLAY_LOADER
from rinkflow.plans.ingest.shifts import SHIFT_LOADER
from rinkflow.plans.ingest.work_list import completed_games, of_games, semi_join_on_game
from rinkflow.session import job
from rinkflow.sources.inputs import (
    read_feed,
    read_unretracted,
    read_unretracted_feed,
    read_table,
)
from rinkflow.sources.responses import decode
from rinkflow.warehouse import Warehouse

GAME_LOADERS = (PLAY_LOADER, SHIFT_LOADER)

# Maps each table to its raw response table and the array field that holds its rows.
SOURCE_ARRAYS = {"plays": ("raw_plays", "plays"), "shifts": ("raw_shifts", "data")}


def get_accepted_responses(loader: Loader, responses: DataFrame) -> DataFrame:
    """Return the requested game and row count (`elements`) of each valid, non-empty response."""
    response_stats = aggregate(
        loader.preview(responses),
        ["requested_game_id", "response_id"],
        # Unlike a row count, the maximum index is not inflated by duplicate deliveries.
        elements="bigint(max(element_index)) + 1",
        violations=f"count_if({violates_constraints(loader.spec)})",
    )
    return response_stats.filter("violations = 0").selectExpr(
        "requested_game_id AS game_id",
        f"'{loader.spec.name}' AS table_name",
        "elements",
    )


def find_missing_games(
    game_ids: DataFrame, stored: DataFrame, responses: DataFrame, array_field: str
) -> DataFrame:
    """Find games missing from `stored` and whether a fetched response has rows in `array_field`."""
    missing_games = game_ids.join(
        stored.select("game_id").distinct(), "game_id", "left_anti"
    )
    fetch_stats = aggregate(
        decode(
            semi_join_on_game(responses, missing_games),
            f"{array_field} array<struct<>>",
        ),
        ["game_id"],
        responses="count(DISTINCT response_id)",
        last_fetched_at="max(fetched_at)",
        has_rows=f"bool_or({element_count(f'doc.{array_field}')} > 0)",
    )
    return missing_games.join(fetch_stats, "game_id", "left").selectExpr(
        "game_id",
        "coalesce(responses, 0) AS responses",
        "last_fetched_at",
        "IF(has_rows, 'load', 'fetch') AS next_step",
    )


@job
def constraint_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every play and shift constraint violation that causes a response to be rejected."""
    reports = []
    for loader in GAME_LOADERS:
        staged = loader.preview(read_feed(spark, data_dir, loader.feed))
        reports.append(
            find_violations(staged, loader.spec).selectExpr(
                f"'{loader.spec.name}' AS table_name",
                "response_id",
                "element_index",
                "column_name",
                "requested_game_id AS game_id",
                "violation",
            )
        )
    report = union_all(reports).distinct()
    return Warehouse(spark, output_dir).publish("rejects/constraint_violations", report)


@job
def load_summary(
    spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """Count the plays and shifts that a load ingests, per completed game and in total.

    Rows are counted before deduplication by key. Games with no ingested rows are reported with
    zero counts.
    """
    game_ids = completed_games(spark, data_dir, season)
    zero_counts = (
        {"table_name": f"'{loader.spec.name}'", "elements": "0L"}
        for loader in GAME_LOADERS
    )
    row_counts = explode_variants(game_ids, *zero_counts)
    for loader in GAME_LOADERS:
        responses = of_games(
            read_unretracted_feed(spark, data_dir, loader.feed), game_ids
        )
        row_counts = row_counts.unionByName(get_accepted_responses(loader, responses))
    counts = aggregate(
        row_counts,
        ["table_name", "game_id"],
        responses_loaded="count_if(elements > 0)",
        rows_loaded="sum(elements)",
    )
    game_counts = ScratchStore(spark, "load-summary").save("games", counts)
    totals = aggregate(
        game_counts,
        ["table_name"],
        total_rows="sum(rows_loaded)",
        total_games="count(*)",
    )
    # Safe to broadcast: `totals` has only two rows, one per table.
    return game_counts.join(broadcast(totals), "table_name")


@job
def pending_games(
    spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """List completed games with missing plays or shifts, and whether to fetch or load next."""
    game_ids = completed_games(spark, data_dir, season)
    reports = []
    for table, (raw_table, array_field) in SOURCE_ARRAYS.items():
        stored = read_table(spark, data_dir, table)
        responses = read_unretracted(spark, data_dir, raw_table)
        reports.append(
            find_missing_games(game_ids, stored, responses, array_field).selectExpr(
                "game_id",
                f"'{table}' AS table_name",
                "responses",
                "last_fetched_at",
                "next_step",
            )
        )
    return union_all(reports)
