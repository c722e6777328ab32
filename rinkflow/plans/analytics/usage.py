"""Shift summaries built from bounded-size histograms and sketches that merge across tasks."""

from pyspark.sql import DataFrame, SparkSession

from rinkflow.functions.frames import FULL_PARTITION_FRAME, CUMULATIVE_FRAME
from rinkflow.operators.reshape import aggregate, explode_variants
from rinkflow.plans.analytics.ice_time import filter_valid_shifts
from rinkflow.session import job
from rinkflow.sources.inputs import read_tables

PERCENTILES = (50, 90, 99)

# Each HyperLogLog sketch has 2**14 registers, for a standard error of about 0.8%.
SKETCH_BITS = 14


def compute_shift_length_quantiles(shifts: DataFrame, players: DataFrame) -> DataFrame:
    """Compute the 50th, 90th and 99th percentiles of shift length per position and period.

    The clock format allows fewer than 60,000 distinct lengths, so the histogram stays small and
    the quantiles are exact.
    """
    positions = players.select("player_id", "position_code")
    shifts_with_position = filter_valid_shifts(shifts).join(
        positions, "player_id", "left"
    )
    lengths = shifts_with_position.selectExpr(
        "coalesce(position_code, 'unknown') AS position_code",
        "period_number",
        "end_second - start_second AS seconds",
    )
    group_cols = ["position_code", "period_number"]
    window = f"PARTITION BY {', '.join(group_cols)} ORDER BY seconds"
    histogram = aggregate(
        lengths, [*group_cols, "seconds"], shifts="count(*)"
    ).selectExpr(
        "*",
        f"sum(shifts) OVER ({window} {CUMULATIVE_FRAME}) AS no_longer",
        f"sum(shifts) OVER ({window} {FULL_PARTITION_FRAME}) AS total",
    )
    quantile_exprs = {
        f"p{percentile}": f"min(IF(100 * no_longer >= {percentile} * total, seconds, NULL))"
        for percentile in PERCENTILES
    }
    return aggregate(histogram, group_cols, shift_count="sum(shifts)", **quantile_exprs)


def active_players(shifts: DataFrame, games: DataFrame) -> DataFrame:
    """Count shifts and estimate distinct players per month, per season and overall.

    Shifts are scanned once to build an HLL sketch per season and month; rollups union the sketches.
    """
    game_months = games.selectExpr(
        "game_id", "season", "left(string(game_date), 7) AS month"
    )
    monthly_sketches = aggregate(
        shifts.join(game_months, "game_id"),
        ["season", "month"],
        shifts="count(*)",
        players=f"hll_sketch_agg(player_id, {SKETCH_BITS})",
    )
    rollup_rows = explode_variants(
        monthly_sketches,
        {"span_kind": "'month'", "span_name": "month"},
        {"span_kind": "'season'", "span_name": "string(season)"},
        {"span_kind": "'all'", "span_name": "'all'"},
    )
    return aggregate(
        rollup_rows,
        ["span_kind", "span_name"],
        shift_count="sum(shifts)",
        active_players="hll_sketch_estimate(hll_union_agg(players))",
    )


@job
def shift_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shift length percentiles, in seconds, by position and period."""
    return compute_shift_length_quantiles(
        *read_tables(spark, data_dir, "shifts", "players")
    )


@job
def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active players per month, per season and overall."""
    return active_players(*read_tables(spark, data_dir, "shifts", "games"))
