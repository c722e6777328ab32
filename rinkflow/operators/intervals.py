"""Operations on game clock intervals, which cover `start_second < t <= end_second`.

A clock has at most 60,000 distinct values. Every window and array of times here has at most one
entry per group and clock value, so its size is bounded regardless of the group's row count. Joins
are equi-joins on time buckets (`slot`), so an interval is only compared with rows close in time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rinkflow.functions.frames import FULL_PARTITION_FRAME, PRECEDING_ROWS_FRAME
from rinkflow.operators.reshape import aggregate

# About two shifts long: most intervals span one or two buckets, and a bucket holds few intervals.
BUCKET_SECONDS = 90


def _time_bucket_expr(second_expr: str) -> str:
    """Build a SQL expression for the time bucket that contains a clock second."""
    return f"(({second_expr}) - 1) div {BUCKET_SECONDS}"


def _explode_time_buckets(intervals_df: DataFrame) -> DataFrame:
    buckets_expr = f"sequence({_time_bucket_expr('start_second + 1')}, {_time_bucket_expr('end_second')})"
    return intervals_df.selectExpr("*", f"explode({buckets_expr}) AS slot")


def _start_window_spec(partition_by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(partition_by)} ORDER BY start_second"


def merge_intervals(intervals_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent intervals per group. `merged` counts the inputs in each."""
    starts_df = aggregate(
        intervals_df,
        [*group_by, "start_second"],
        end_second="max(end_second)",
        merged="count(*)",
    )
    return _merge_distinct_starts(starts_df, group_by)


def _merge_distinct_starts(starts_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Merge by gaps and islands: keep each island's first row and extend it to the next gap."""
    window = _start_window_spec(group_by)
    island_starts_df = starts_df.selectExpr(
        *group_by,
        "start_second",
        f"max(end_second) OVER ({window} {PRECEDING_ROWS_FRAME}) AS end_before",
        f"max(end_second) OVER ({window} {FULL_PARTITION_FRAME}) AS last_end",
        f"coalesce(sum(merged) OVER ({window} {PRECEDING_ROWS_FRAME}), 0) AS count_before",
        f"sum(merged) OVER ({window} {FULL_PARTITION_FRAME}) AS total",
    ).filter("end_before IS NULL OR end_before < start_second")
    return island_starts_df.selectExpr(
        *group_by,
        "start_second",
        f"coalesce(lead(end_before) OVER ({window}), last_end) AS end_second",
        f"coalesce(lead(count_before) OVER ({window}), total) - count_before AS merged",
    )


def find_overlap_candidates(
    intervals_df: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Return the start times of intervals that may overlap another in the same group.

    An interval overlaps another, exact duplicates aside, if and only if it ends later than the
    `overlaps_after` of its start time.
    """
    starts_df = aggregate(
        intervals_df,
        [*group_by, "start_second"],
        first_end="min(end_second)",
        last_end="max(end_second)",
        intervals="count(*)",
    )
    window = _start_window_spec(group_by)
    threshold_expr = f"""IF(
        first_end < last_end OR start_second < max(last_end) OVER ({window} {PRECEDING_ROWS_FRAME}),
        start_second,
        lead(start_second) OVER ({window}))"""
    return (
        starts_df.selectExpr("*", f"{threshold_expr} AS overlaps_after")
        .filter("intervals > 1 OR last_end > overlaps_after")
        .select(*group_by, "start_second", "overlaps_after")
    )


def join_covering_intervals(
    times_df: DataFrame, intervals_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join each row of `times_df` to intervals that match on `join_keys` and cover its `second`.

    The result keeps `slot`, so an aggregation that also groups by it needs no further shuffle.
    """
    bucketed_df = times_df.selectExpr("*", f"{_time_bucket_expr('second')} AS slot")
    # Force a sort-merge join: both sides grow with the data, so broadcasting on a size estimate
    # is unsafe.
    joined_df = bucketed_df.join(
        _explode_time_buckets(intervals_df).hint("merge"), [*join_keys, "slot"]
    )
    return joined_df.filter("start_second < second AND second <= end_second")


def compute_overlaps(
    intervals_df: DataFrame, group_by: Sequence[str], member_column: str
) -> DataFrame:
    """Return the overlap in `seconds` for each pair of intervals of members `first` < `second`.

    Two intervals can share several buckets; they count only in the one where their overlap begins.
    """
    join_keys = [*group_by, "slot"]
    bucketed_df = _explode_time_buckets(intervals_df).select(
        *join_keys, member_column, "start_second", "end_second"
    )
    left_df = bucketed_df.toDF(*join_keys, "first", "first_start", "first_end")
    right_df = bucketed_df.toDF(*join_keys, "second", "second_start", "second_end")
    start = "greatest(first_start, second_start)"
    end = "least(first_end, second_end)"
    return (
        left_df.join(right_df.hint("merge"), join_keys)
        .filter(
            f"first < second AND {start} < {end} AND slot = {_time_bucket_expr(f'{start} + 1')}"
        )
        .selectExpr(*group_by, "first", "second", f"{end} - {start} AS seconds")
    )


def collect_active_members(
    times_df: DataFrame,
    intervals_df: DataFrame,
    join_keys: Sequence[str],
    **member_exprs: str,
) -> DataFrame:
    """Collect sorted arrays of `member_exprs` for each row of `times_df` that an interval covers.

    The rows of `times_df` must be distinct. Intervals are aggregated only after the join, so
    adaptive query execution can split a skewed bucket across tasks, and no collected array is
    larger than the result for one point in time.
    """
    agg_exprs = {
        name: f"sort_array(collect_set({expr}))" for name, expr in member_exprs.items()
    }
    joined_df = join_covering_intervals(times_df, intervals_df, join_keys)
    return aggregate(joined_df, [*times_df.columns, "slot"], **agg_exprs).drop("slot")


def segment_by_membership(
    intervals_df: DataFrame, group_by: Sequence[str], member_expr: str
) -> DataFrame:
    """Return each group's maximal intervals with a constant, non-empty set of `present` members."""
    endpoints_df = intervals_df.selectExpr(
        *group_by, "explode(array(start_second, end_second)) AS second"
    )
    boundaries_df = aggregate(
        endpoints_df, group_by, changes="sort_array(collect_set(second))"
    )
    segments_expr = """transform(
        slice(changes, 2, array_size(changes)),
        (until, index) -> struct(changes[index] AS since, until AS second))"""
    times_df = boundaries_df.selectExpr(*group_by, f"inline({segments_expr})")
    segments_df = collect_active_members(
        times_df, intervals_df, group_by, present=member_expr
    ).selectExpr(
        *group_by,
        "present",
        "since AS start_second",
        "second AS end_second",
        "1 AS merged",
    )
    return _merge_distinct_starts(segments_df, [*group_by, "present"]).drop("merged")
