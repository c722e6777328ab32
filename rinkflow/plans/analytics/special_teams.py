"""Power plays and penalty kills, derived from the skater counts recorded on each play."""

from pyspark.sql import DataFrame, SparkSession

from rinkflow.functions.hockey import NOT_SHOOTOUT, strength_state
from rinkflow.functions.times import parse_clock_seconds
from rinkflow.operators.reshape import (
    aggregate,
    add_columns_without_pushdown,
    explode_variants,
)
from rinkflow.operators.sequences import CHUNK_ROWS, ChunkedWindow, running_max, lag_row
from rinkflow.plans.lookups.games import explode_game_sides
from rinkflow.session import job
from rinkflow.sources.inputs import read_tables

CLOCK_ORDER = ("second", "play_order", "event_id")


def compute_power_plays_per_game(
    plays: DataFrame, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Compute power play count, duration, goals and conversions (`scored_in`) per game and side.

    A power play is a run of consecutive plays in a period where one side has more skaters,
    including after pulling its goalie. It ends at the first play after the run.
    """
    timed_plays = add_columns_without_pushdown(
        plays.filter(NOT_SHOOTOUT),
        second=parse_clock_seconds("time_in_period"),
        play_order=f"coalesce(bigint(sort_order), {2**31})",
        ahead=f"""CASE {strength_state("situation_code", "true")}
            WHEN 'PP' THEN 'home' WHEN 'SH' THEN 'away' WHEN 'EV' THEN 'nobody' END""",
        scores="event_type = 'goal' AND strength <=> 'PP'",
    ).filter("second IS NOT NULL AND ahead IS NOT NULL")
    sort_key = f"struct({', '.join(CLOCK_ORDER)})"
    windowed_plays = ChunkedWindow(
        timed_plays, ["game_id", "period_number"], CLOCK_ORDER, chunk_rows
    ).look_back(
        timed_plays,
        previous=lag_row("ahead", "second"),
        last_goal=running_max(f"IF(scores, {sort_key}, NULL)"),
        home_break=running_max(f"IF(ahead = 'home', NULL, {sort_key})"),
        away_break=running_max(f"IF(ahead = 'away', NULL, {sort_key})"),
    )
    side_variants = (
        {"side": f"'{side}'", "last_break": f"{side}_break"}
        for side in ("home", "away")
    )
    is_first_goal = "(last_goal IS NULL OR last_goal <= last_break)"
    return aggregate(
        explode_variants(windowed_plays, *side_variants).filter(
            "side IN (ahead, previous.ahead)"
        ),
        ["game_id", "side"],
        power_plays="count_if(ahead = side AND NOT previous.ahead <=> side)",
        seconds="sum(IF(previous.ahead = side, second - previous.second, 0))",
        goals="count_if(ahead = side AND scores)",
        scored_in=f"count_if(ahead = side AND scores AND {is_first_goal})",
    )


def compute_special_team_rates(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Compute power play and penalty kill totals and rates per season and team."""
    power_plays = compute_power_plays_per_game(plays).join(
        explode_game_sides(games), ["game_id", "side"]
    )
    role_variants = {"club": "team", "attacks": "true"}, {
        "club": "opponent",
        "attacks": "false",
    }

    def sum_for_role(metric: str, is_attacking: bool) -> str:
        return f"sum(IF(attacks = {is_attacking}, {metric}, 0))"

    successful_kills = sum_for_role("power_plays - scored_in", False)
    return aggregate(
        explode_variants(power_plays, *role_variants),
        ["season", "club"],
        power_plays=sum_for_role("power_plays", True),
        pp_seconds=sum_for_role("seconds", True),
        pp_goals=sum_for_role("goals", True),
        pp_rate=f"try_divide({sum_for_role('goals', True)}, {sum_for_role('power_plays', True)})",
        penalty_kills=sum_for_role("power_plays", False),
        pk_seconds=sum_for_role("seconds", False),
        pk_goals_against=sum_for_role("goals", False),
        kill_rate=f"try_divide({successful_kills}, {sum_for_role('power_plays', False)})",
    ).withColumnRenamed("club", "team")


@job
def power_play_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's power play and penalty kill efficiency per season."""
    return compute_special_team_rates(*read_tables(spark, data_dir, "plays", "games"))
