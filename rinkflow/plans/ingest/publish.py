"""Publish read-optimized copies of the core tables, partitioned by season and sorted by game."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rinkflow.operators.reshape import aggregate, union_all
from rinkflow.session import job, run_concurrently
from rinkflow.sources.inputs import create_keys_df, read_table
from rinkflow.specs import CORE_TABLES, Layout
from rinkflow.warehouse import Warehouse

UNKNOWN_SEASON = 0

# Each sort order ends with the table's key, so a very large game can still be split across files.
SEASON_LAYOUTS = {
    "games": Layout("season", sort_by=("game_date", "game_id"), ranged=True),
    "plays": Layout(
        "season", sort_by=("game_id", "sort_order", "event_id"), ranged=True
    ),
    "shifts": Layout(
        "season", sort_by=("game_id", "period_number", "shift_id"), ranged=True
    ),
}


def read_published(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Read a table written by `publish_season_tables`. Filtering on `season` prunes partitions."""
    return warehouse.table(f"by_season/{table_name}", SEASON_LAYOUTS[table_name]).read()


def publish_by_season(
    warehouse: Warehouse, table_name: str, df: DataFrame, games: DataFrame
) -> DataFrame:
    """Write a table partitioned by season and return it.

    Rows with no matching game go to the `UNKNOWN_SEASON` partition.
    """
    if "season" not in df.columns:
        df = df.join(games.select("game_id", "season"), "game_id", "left").selectExpr(
            *df.columns, f"coalesce(season, {UNKNOWN_SEASON}) AS season"
        )
    return warehouse.publish(f"by_season/{table_name}", df, SEASON_LAYOUTS[table_name])


@job
def publish_season_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write games, plays and shifts partitioned by season and sorted by game, and return counts.

    The layout replaces indexes: a lookup by season reads one partition, and a lookup by date or
    game skips most of that partition's rows.
    """
    warehouse = Warehouse(spark, output_dir)
    games = read_table(spark, data_dir, "games")

    def publish_table(table_name: str) -> DataFrame:
        published = publish_by_season(
            warehouse, table_name, read_table(spark, data_dir, table_name), games
        )
        return published.selectExpr(
            f"'{table_name}' AS table_name", "season", "game_id"
        )

    tables = run_concurrently(
        spark, *(partial(publish_table, table_name) for table_name in SEASON_LAYOUTS)
    )
    return aggregate(
        union_all(tables),
        ["table_name", "season"],
        row_count="count(*)",
        game_count="count(DISTINCT game_id)",
        first_game_id="min(game_id)",
        last_game_id="max(game_id)",
    )


@job
def table_folders(
    spark: SparkSession, data_dir: str, table: str = "by_season/plays"
) -> DataFrame:
    """List the Parquet folders in a table's current version, for readers not using this library.

    The table's root folder also contains earlier versions, so it must not be read directly.
    """
    return create_keys_df(
        spark, "folder", "string", Warehouse(spark, data_dir).table(table).paths()
    )


@job
def compact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the existing core tables in `data_dir` and list the resulting folders.

    A table keeps the id ranges it was created with, so all newer games land in its last range.
    Run this when write amplification from daily loads gets too high, for example once a season.
    """
    tables = (Warehouse(spark, data_dir).keyed(spec) for spec in CORE_TABLES)
    folders = []
    for table in tables:
        if table.version:
            table.compact()
            folders += table.files.paths()
    return create_keys_df(spark, "folder", "string", folders)
