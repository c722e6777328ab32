"""Time-on-ice metrics computed from shift charts.

Shift charts contain duplicate and overlapping shifts, but each second is counted only once. A
spell is a continuous interval a player spent on the ice in a period, merged from one or more shifts.
"""

from pyspark.sql import DataFrame, SparkSession

from rinkflow.functions.times import parse_clock_seconds
from rinkflow.operators.intervals import (
    merge_intervals,
    compute_overlaps,
    segment_by_membership,
)
from rinkflow.operators.reshape import aggregate, add_columns_without_pushdown
from rinkflow.session import job
from rinkflow.sources.inputs import read_table

PERIOD_KEY = ("game_id", "period_number")
PLAYER_PERIOD_KEY = (*PERIOD_KEY, "player_id")
TEAM_PERIOD_KEY = (*PERIOD_KEY, "team_id")


def format_id_list(ids_expr: str) -> str:
    """Build SQL that formats an ID array as a comma-separated string, empty for a null array."""
    return f"concat_ws(',', cast({ids_expr} AS array<string>))"


def with_shift_seconds(shifts: DataFrame) -> DataFrame:
    """Add `start_second` and `end_second`, which are null if the clock time cannot be parsed."""
    return add_columns_without_pushdown(
        shifts,
        start_second=parse_clock_seconds("start_time"),
        end_second=parse_clock_seconds("end_time"),
    )


def filter_valid_shifts(shifts: DataFrame) -> DataFrame:
    """Keep shifts with parseable times and a positive duration, which excludes goal markers."""
    return with_shift_seconds(shifts).filter("start_second < end_second")


def filter_team_shifts(shifts: DataFrame) -> DataFrame:
    """Keep valid shifts with a non-null `team_id`."""
    return filter_valid_shifts(shifts.filter("team_id IS NOT NULL"))


def compute_ice_time_per_game(shifts: DataFrame) -> DataFrame:
    """Compute valid shift counts, spell counts and spell durations per game and player."""
    return aggregate(
        merge_intervals(filter_valid_shifts(shifts), PLAYER_PERIOD_KEY),
        ["game_id", "player_id"],
        shift_rows="sum(merged)",
        spells="count(*)",
        ice_seconds="sum(end_second - start_second)",
        longest_spell="max(end_second - start_second)",
    )


def compute_teammate_overlaps(shifts: DataFrame) -> DataFrame:
    """Return each on-ice overlap of two teammates in `seconds`; `player_a` has the lower ID."""
    merged_shifts = merge_intervals(
        filter_team_shifts(shifts), [*TEAM_PERIOD_KEY, "player_id"]
    )
    overlaps = compute_overlaps(merged_shifts, TEAM_PERIOD_KEY, "player_id")
    return overlaps.withColumnsRenamed({"first": "player_a", "second": "player_b"})


def compute_shared_ice_time(shifts: DataFrame) -> DataFrame:
    """Compute shared ice time and the number of shared games per team and player pair."""
    return aggregate(
        compute_teammate_overlaps(shifts),
        ["team_id", "player_a", "player_b"],
        shared_seconds="sum(seconds)",
        game_count="count(DISTINCT game_id)",
    )


def build_stints(shifts: DataFrame) -> DataFrame:
    """Return each interval of a period in which a team's lineup is unchanged and non-empty."""
    return segment_by_membership(
        filter_team_shifts(shifts), TEAM_PERIOD_KEY, "player_id"
    ).selectExpr(
        *TEAM_PERIOD_KEY,
        "start_second",
        "end_second",
        f"{format_id_list('present')} AS lineup",
        "bigint(array_size(present)) AS player_count",
    )


@job
def player_ice_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's ice time per game without double-counting overlapping shifts."""
    return compute_ice_time_per_game(read_table(spark, data_dir, "shifts"))


@job
def shared_ice_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total time each pair of teammates spent on the ice together."""
    return compute_shared_ice_time(read_table(spark, data_dir, "shifts"))


@job
def lineup_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each period into stints during which a team's on-ice lineup does not change."""
    return build_stints(read_table(spark, data_dir, "shifts"))
