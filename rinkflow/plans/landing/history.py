"""Compact landed responses into a history partitioned by season."""

from pyspark.sql import DataFrame, SparkSession

from rinkflow.defaults import CURRENT_SEASON
from rinkflow.operators.reshape import union_all
from rinkflow.plans.ingest.work_list import get_completed_game_ids
from rinkflow.session import job
from rinkflow.sources.history import ResponseHistory, is_per_game
from rinkflow.sources.inputs import RESPONSE_TABLES, read_table
from rinkflow.warehouse import Warehouse


def build_history_index(history: ResponseHistory, game_ids: DataFrame) -> DataFrame:
    """List each stored response with its body hash and whether its game is in `game_ids`."""
    index_dfs = []
    for table in RESPONSE_TABLES:
        responses = history.read(table).selectExpr(
            "* EXCEPT (body)", "sha2(body, 256) AS body_sha256"
        )
        on_work_list_expr = "false"
        if is_per_game(table):
            responses = responses.join(
                game_ids.selectExpr("game_id", "true AS listed"), "game_id", "left"
            )
            on_work_list_expr = "listed IS NOT NULL"
        index_dfs.append(
            responses.selectExpr(
                f"'{table}' AS source_table",
                "response_id",
                "of_season AS season",
                "feed",
                "request_path",
                "fetched_at",
                "http_status",
                "body_sha256",
                f"{on_work_list_expr} AS on_work_list",
            )
        )
    return union_all(index_dfs)


@job
def compact_response_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Add each landed response, including failures, to the history once and return its index.

    Schedules are partitioned by their requested season, and plays, shifts and boxscores by the
    requested game's season. All other feeds use season 0. Loads whose `history_dir` points to the
    `history` directory read it instead of the raw tables and prune other seasons' plays and shifts.
    `on_work_list` flags responses for the completed games of `season`.
    """
    history = ResponseHistory(Warehouse(spark, output_dir).folder / "history")
    games = read_table(spark, data_dir, "games")
    history.add(
        {table: read_table(spark, data_dir, table) for table in RESPONSE_TABLES}, games
    )
    return build_history_index(history, get_completed_game_ids(games, season))
