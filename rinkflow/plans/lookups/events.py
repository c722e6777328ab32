"""Look up plays and shifts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rinkflow.defaults import CURRENT_SEASON
from rinkflow.operators.reshape import filter_by_values, explode_variants
from rinkflow.plans.ingest.work_list import completed_games
from rinkflow.plans.lookups.games import find_players
from rinkflow.session import job
from rinkflow.sources.inputs import create_keys_df, read_games, read_table
from rinkflow.specs import SHIFTS


def find_plays(plays: DataFrame, event_types: Sequence[str]) -> DataFrame:
    """Return plays of the given event types, with their game time and coordinates."""
    return filter_by_values(plays, event_type=event_types).selectExpr(
        "game_id",
        "event_id",
        "sort_order",
        "period_number",
        "time_in_period",
        "event_type",
        "event_owner_team_id",
        "strength",
        "x_coord",
        "y_coord",
        "distance",
        "shot_type",
    )


def find_player_shots(plays: DataFrame, player_ids: DataFrame) -> DataFrame:
    """Return plays whose shooter or scorer is in `player_ids.player_id`, one row per matching role."""
    shots = plays.filter(
        "shooting_player_id IS NOT NULL OR scoring_player_id IS NOT NULL"
    )
    shots_by_role = explode_variants(
        shots.drop("player_id"),
        {"player_role": "'shooter'", "player_id": "shooting_player_id"},
        {"player_role": "'scorer'", "player_id": "scoring_player_id"},
    ).filter("player_id IS NOT NULL")
    return shots_by_role.join(
        player_ids.select("player_id"), "player_id", "left_semi"
    ).selectExpr(
        "game_id",
        "event_id",
        "player_role",
        "player_id",
        "event_type",
        "period_number",
        "time_in_period",
        "shot_type",
        "strength",
        "distance",
    )


def find_player_shifts(shifts: DataFrame, player_ids: DataFrame) -> DataFrame:
    """Return shifts for the players in `player_ids.player_id`, across all games and teams."""
    player_shifts = shifts.join(
        player_ids.select("player_id"), "player_id", "left_semi"
    )
    return player_shifts.selectExpr(*SHIFTS.data_columns)


def _resolve_game_ids(
    spark: SparkSession, data_dir: str, season: int, game_ids: Sequence[int] | None
) -> DataFrame | Sequence[int]:
    return completed_games(spark, data_dir, season) if game_ids is None else game_ids


def _resolve_player_ids(
    spark: SparkSession,
    data_dir: str,
    positions: Sequence[str],
    player_ids: Sequence[int] | None,
) -> DataFrame:
    if player_ids is None:
        return find_players(read_table(spark, data_dir, "players"), positions=positions)
    return create_keys_df(spark, "player_id", "bigint", player_ids)


@job
def plays_by_game_type(
    spark: SparkSession,
    data_dir: str,
    season: int = CURRENT_SEASON,
    event_types: Sequence[str] = ("goal", "shot-on-goal"),
    game_ids: Sequence[int] | None = None,
) -> DataFrame:
    """List plays filtered by game and event type (by default, goals and shots on goal).

    `game_ids` defaults to the completed games of `season`.
    """
    resolved_game_ids = _resolve_game_ids(spark, data_dir, season, game_ids)
    return find_plays(
        read_games(spark, data_dir, "plays", resolved_game_ids), event_types
    )


@job
def plays_by_player(
    spark: SparkSession,
    data_dir: str,
    positions: Sequence[str] = ("D",),
    player_ids: Sequence[int] | None = None,
) -> DataFrame:
    """List shots and goals for the given players.

    If `player_ids` is omitted, players are selected by `positions` (defensemen by default).
    Explicit IDs are pushed down to the scan, which uses Bloom filters to skip row groups.
    """
    plays = read_table(spark, data_dir, "plays")
    if player_ids is not None:
        shooter = plays["shooting_player_id"]
        scorer = plays["scoring_player_id"]
        plays = plays.filter(shooter.isin(*player_ids) | scorer.isin(*player_ids))
    return find_player_shots(
        plays, _resolve_player_ids(spark, data_dir, positions, player_ids)
    )


@job
def shifts_by_game_period(
    spark: SparkSession,
    data_dir: str,
    season: int = CURRENT_SEASON,
    period: int | None = 3,
    game_ids: Sequence[int] | None = None,
) -> DataFrame:
    """List shifts filtered by game and period (the third by default, or all if `period` is None).

    `game_ids` defaults to the completed games of `season`.
    """
    shifts = read_games(
        spark, data_dir, "shifts", _resolve_game_ids(spark, data_dir, season, game_ids)
    )
    periods = None if period is None else [period]
    return filter_by_values(shifts, period_number=periods).selectExpr(
        *SHIFTS.data_columns
    )


@job
def shifts_by_player(
    spark: SparkSession,
    data_dir: str,
    positions: Sequence[str] = ("C",),
    player_ids: Sequence[int] | None = None,
) -> DataFrame:
    """List shifts for the given players.

    If `player_ids` is omitted, players are selected by `positions` (centres by default).
    Explicit IDs are pushed down to the scan, which uses Bloom filters to skip row groups.
    """
    shifts = filter_by_values(
        read_table(spark, data_dir, "shifts"), player_id=player_ids
    )
    return find_player_shifts(
        shifts, _resolve_player_ids(spark, data_dir, positions, player_ids)
    )
