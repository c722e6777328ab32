"""On-ice players for each shot attempt. Shifts are start-exclusive and end-inclusive."""

from pyspark.sql import DataFrame, SparkSession

from rinkflow.functions.documents import element_count
from rinkflow.functions.hockey import SHOT_ATTEMPT, FIVE_ON_FIVE
from rinkflow.functions.times import parse_clock_seconds
from rinkflow.operators.intervals import (
    join_covering_intervals,
    collect_active_members,
    merge_intervals,
)
from rinkflow.operators.joins import join_aggregated
from rinkflow.operators.reshape import aggregate, add_columns_without_pushdown
from rinkflow.plans.analytics.ice_time import (
    PERIOD_KEY,
    format_id_list,
    filter_team_shifts,
)
from rinkflow.session import job
from rinkflow.sources.inputs import read_tables

GAME_SECOND_KEY = (*PERIOD_KEY, "second")


def get_timed_attempts(plays: DataFrame) -> DataFrame:
    """Return shot attempts with a shooting team and a valid clock time, parsed into `second`."""
    attempts = plays.filter(f"{SHOT_ATTEMPT} AND event_owner_team_id IS NOT NULL")
    return add_columns_without_pushdown(
        attempts, second=parse_clock_seconds("time_in_period")
    ).filter("second IS NOT NULL")


def build_attempt_lineups(plays: DataFrame, shifts: DataFrame) -> DataFrame:
    """Return each attempt with sorted arrays of the shooting team's and all other on-ice players.

    An array may be null instead of empty.
    """
    attempts = get_timed_attempts(plays)
    join_keys = [*GAME_SECOND_KEY, "event_owner_team_id"]
    lineups = collect_active_members(
        attempts.selectExpr(*join_keys).distinct(),
        filter_team_shifts(shifts),
        PERIOD_KEY,
        for_players="IF(team_id = event_owner_team_id, player_id, NULL)",
        against_players="IF(team_id = event_owner_team_id, NULL, player_id)",
    )
    # Both sides grow with the data, so neither should be broadcast based on a size estimate.
    attempt_lineups = join_aggregated(
        attempts.hint("merge"), lineups, join_keys, "left"
    )
    return attempt_lineups.selectExpr(
        "game_id", "event_id", "for_players", "against_players"
    )


def count_on_ice_attempts(plays: DataFrame, shifts: DataFrame) -> DataFrame:
    """Count on-ice attempts and goals, for and against, per player and team.

    Attempts are pre-aggregated per second, which limits join fan-out to one row per second of a
    shift regardless of the game's play count. Overlapping shifts are merged first so each second
    matches a player only once, and the joined rows are aggregated without being materialized.
    """
    team_counts = aggregate(
        get_timed_attempts(plays),
        [*GAME_SECOND_KEY, "event_owner_team_id"],
        attempts="count(*)",
        goals="count_if(event_type = 'goal')",
    )
    counts_per_second = aggregate(
        team_counts,
        GAME_SECOND_KEY,
        attempts="sum(attempts)",
        goals="sum(goals)",
        by_team="map_from_entries(collect_list((event_owner_team_id, struct(attempts, goals))))",
    )
    merged_shifts = merge_intervals(
        filter_team_shifts(shifts), [*PERIOD_KEY, "player_id", "team_id"]
    )
    on_ice_counts = join_covering_intervals(
        counts_per_second, merged_shifts, PERIOD_KEY
    ).selectExpr(
        "player_id",
        "team_id",
        "attempts",
        "goals",
        "coalesce(by_team[team_id].attempts, 0) AS own_attempts",
        "coalesce(by_team[team_id].goals, 0) AS own_goals",
    )
    return aggregate(
        on_ice_counts,
        ["player_id", "team_id"],
        attempts_for="sum(own_attempts)",
        attempts_against="sum(attempts - own_attempts)",
        goals_for="sum(own_goals)",
        goals_against="sum(goals - own_goals)",
        attempt_share="sum(own_attempts) / sum(attempts)",
    )


@job
def players_on_ice(spark: SparkSession, data_dir: str) -> DataFrame:
    """List both teams' on-ice players for every shot attempt."""
    return build_attempt_lineups(
        *read_tables(spark, data_dir, "plays", "shifts")
    ).selectExpr(
        "game_id",
        "event_id",
        f"{format_id_list('for_players')} AS for_players",
        f"{format_id_list('against_players')} AS against_players",
        f"{element_count('for_players')} AS for_count",
        f"{element_count('against_players')} AS against_count",
    )


@job
def on_ice_shot_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-on-five attempts and goals for and against while each player is on the ice."""
    plays, shifts = read_tables(spark, data_dir, "plays", "shifts")
    return count_on_ice_attempts(plays.filter(FIVE_ON_FIVE), shifts)
