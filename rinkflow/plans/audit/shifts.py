"""Data quality checks for the shifts table."""

from pyspark.sql import DataFrame, SparkSession

from rinkflow.folders import ScratchStore
from rinkflow.functions.times import parse_clock_seconds
from rinkflow.operators.intervals import find_overlap_candidates
from rinkflow.operators.joins import join_aggregated
from rinkflow.operators.reshape import aggregate
from rinkflow.plans.analytics.ice_time import (
    PLAYER_PERIOD_KEY,
    filter_valid_shifts,
    with_shift_seconds,
)
from rinkflow.session import job
from rinkflow.sources.inputs import read_table

CLOCK_ISSUE_EXPR = f"""CASE
    WHEN start_second IS NULL OR end_second IS NULL THEN 'unreadable'
    WHEN end_second < start_second THEN 'reversed'
    WHEN {parse_clock_seconds("duration")} != end_second - start_second THEN 'wrong_duration' END"""


def find_shift_issues(shifts: DataFrame) -> DataFrame:
    """Return one row per shift and issue: invalid clock values, a duplicate or an overlap.

    Duplicates and overlaps are detected per player. Among shifts with identical times, all but the
    lowest id are duplicates. To avoid pairwise comparisons, each shift is checked against an
    aggregate of the shifts with the same start time.
    """
    scratch = ScratchStore(shifts.sparkSession, "shift-problems")
    start_key = [*PLAYER_PERIOD_KEY, "start_second"]
    overlap_candidates = scratch.save(
        "crowded",
        find_overlap_candidates(filter_valid_shifts(shifts), PLAYER_PERIOD_KEY),
    )
    flagged_shifts = with_shift_seconds(shifts).join(
        overlap_candidates.selectExpr("*", "true AS crowded"), start_key, "left"
    )
    candidates = flagged_shifts.selectExpr(
        "shift_id",
        *start_key,
        "end_second",
        f"{CLOCK_ISSUE_EXPR} AS clock_problem",
        "crowded AND start_second < end_second AS crowded",
        "end_second > overlaps_after AS overlapped",
    )
    candidates = scratch.save(
        "suspects", candidates.filter("crowded OR clock_problem IS NOT NULL")
    )
    scratch.keep_only("suspects")

    interval_key = [*start_key, "end_second"]
    original_ids = aggregate(
        candidates.filter("crowded"), interval_key, original_id="min(shift_id)"
    )
    issues_expr = """array_compact(array(
        clock_problem,
        IF(shift_id > original_id, 'duplicate', NULL),
        IF(overlapped, 'overlap', NULL)))"""
    return join_aggregated(candidates, original_ids, interval_key, "left").selectExpr(
        "shift_id", f"explode({issues_expr}) AS problem", "game_id", "player_id"
    )


@job
def shift_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag shifts with unparseable or reversed clocks, wrong durations, duplicates and overlaps."""
    return find_shift_issues(read_table(spark, data_dir, "shifts"))
