"""Build player game logs from the four core tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rinkflow.operators.dedup import first_per_key
from rinkflow.operators.reshape import aggregate, filter_by_values
from rinkflow.plans.analytics.ice_time import (
    compute_ice_time_per_game,
    filter_valid_shifts,
)
from rinkflow.plans.analytics.players import count_player_stats
from rinkflow.session import job
from rinkflow.sources.inputs import read_games, read_table

PLAYER_GAME_KEY = ["player_id", "game_id"]
SCORING_STATS = ["goals", "assists", "shots_on_goal"]


def build_game_logs(
    games: DataFrame, players: DataFrame, plays: DataFrame, shifts: DataFrame
) -> DataFrame:
    """Return one row per known game and player with ice time, a goal, an assist or a shot.

    The team is the most frequent one in the player's shifts, as rosters only hold the current team.
    """
    shifts_with_team = filter_valid_shifts(shifts.filter("team_abbrev IS NOT NULL"))
    shift_counts = aggregate(
        shifts_with_team, [*PLAYER_GAME_KEY, "team_abbrev"], votes="count(*)"
    )
    teams = first_per_key(shift_counts, PLAYER_GAME_KEY, ["votes DESC", "team_abbrev"])
    game_logs = (
        compute_ice_time_per_game(shifts)
        .join(
            teams.selectExpr(*PLAYER_GAME_KEY, "team_abbrev AS team"),
            PLAYER_GAME_KEY,
            "left",
        )
        .join(
            count_player_stats(plays, ["game_id"], SCORING_STATS),
            PLAYER_GAME_KEY,
            "full",
        )
        .fillna(0, [*SCORING_STATS, "ice_seconds"])
        .join(games, "game_id")
        .join(players.select("player_id", "last_name"), "player_id", "left")
    )
    return game_logs.selectExpr(
        *PLAYER_GAME_KEY,
        "season",
        "game_date",
        "last_name",
        "team",
        "CASE team WHEN home_team THEN 'home' WHEN away_team THEN 'away' END AS side",
        "CASE team WHEN home_team THEN away_team WHEN away_team THEN home_team END AS opponent",
        *SCORING_STATS,
        "ice_seconds",
    )


@job
def player_game_log(
    spark: SparkSession,
    data_dir: str,
    player_ids: Sequence[int] | None = None,
    game_ids: Sequence[int] | None = None,
    teams: Sequence[str] | None = None,
) -> DataFrame:
    """List opponent, scoring and ice time per game, optionally filtered by player, game or team."""
    games, plays, shifts = (
        read_games(spark, data_dir, name, game_ids)
        for name in ("games", "plays", "shifts")
    )
    players = filter_by_values(
        read_table(spark, data_dir, "players"), player_id=player_ids
    )
    game_logs = build_game_logs(
        games, players, plays, filter_by_values(shifts, player_id=player_ids)
    )
    return filter_by_values(game_logs, player_id=player_ids, team=teams)
