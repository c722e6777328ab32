"""Incremental jobs that ingest the files added to `data_dir` since their last run on `output_dir`.

Play and shift responses for unfinished games are deferred until a later run finds the game marked
completed in the games table. The jobs can therefore run in any order. A backlog is merged in
micro-batches of `portion_bytes` of input files, and committed batches survive an interruption.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rinkflow.defaults import CURRENT_SEASON
from rinkflow.plans.ingest.season import rows_as_text
from rinkflow.session import job
from rinkflow.sources.inputs import MAX_BATCH_BYTES, read_responses, stream_table
from rinkflow.streaming.incremental import IncrementalTable
from rinkflow.streaming.loads import (
    catch_up_tables,
    games_stream,
    players_stream,
    plays_stream,
    shifts_stream,
)
from rinkflow.streaming.monitors import (
    FeedHealthMonitor,
    GameReadinessMonitor,
    LineMovementMonitor,
)
from rinkflow.warehouse import Warehouse


def _catch_up_and_read(table: IncrementalTable) -> DataFrame:
    table.catch_up()
    return table.read()


@job
def catch_up_games(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    portion_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Merge new schedule responses into the games table and return the table."""
    warehouse = Warehouse(spark, output_dir, initial_dir=data_dir)
    responses = stream_table(spark, data_dir, "raw_schedules", portion_bytes)
    return _catch_up_and_read(games_stream(responses, warehouse))


@job
def catch_up_players(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    portion_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Merge new roster responses into the players table and return the table."""
    warehouse = Warehouse(spark, output_dir, initial_dir=data_dir)
    responses = stream_table(spark, data_dir, "raw_rosters", portion_bytes)
    return _catch_up_and_read(players_stream(responses, warehouse))


@job
def catch_up_plays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int = CURRENT_SEASON,
    portion_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Merge new plays for a season's completed games into the plays table."""
    warehouse = Warehouse(spark, output_dir, initial_dir=data_dir)
    responses = stream_table(spark, data_dir, "raw_plays", portion_bytes)
    return _catch_up_and_read(plays_stream(responses, warehouse, season))


@job
def catch_up_shifts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int = CURRENT_SEASON,
    portion_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Merge new shift charts for a season's completed games into the shifts table."""
    warehouse = Warehouse(spark, output_dir, initial_dir=data_dir)
    responses = stream_table(spark, data_dir, "raw_shifts", portion_bytes)
    return _catch_up_and_read(shifts_stream(responses, warehouse, season))


@job
def catch_up_season(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int = CURRENT_SEASON,
    portion_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Merge all new responses into the four core tables and return their rows as text."""
    warehouse = Warehouse(spark, output_dir, initial_dir=data_dir)
    catch_up_tables(data_dir, warehouse, season, portion_bytes)
    return rows_as_text(warehouse)


@job
def catch_up_line_moves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    portion_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Update each betting line's price movement summary from new odds responses."""
    responses = stream_table(spark, data_dir, "raw_daily", portion_bytes)
    return _catch_up_and_read(
        LineMovementMonitor(responses, Warehouse(spark, output_dir))
    )


@job
def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    portion_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Update each feed's hourly failure and volume metrics from new responses."""
    stream_reader = partial(stream_table, portion_bytes=portion_bytes)
    responses = read_responses(spark, data_dir, reader=stream_reader)
    return _catch_up_and_read(
        FeedHealthMonitor(responses, Warehouse(spark, output_dir))
    )


@job
def stream_game_readiness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    portion_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Track new plays, shifts and boxscores to determine when each game is ready for analysis."""
    tables = ("raw_plays", "raw_shifts", "raw_boxscores")
    streams = (stream_table(spark, data_dir, name, portion_bytes) for name in tables)
    return _catch_up_and_read(
        GameReadinessMonitor(*streams, Warehouse(spark, output_dir))
    )
