"""Look up games and players."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rinkflow.defaults import CURRENT_SEASON
from rinkflow.operators.reshape import explode_variants
from rinkflow.session import job
from rinkflow.sources.inputs import create_keys_df, read_table
from rinkflow.specs import GAMES, PLAYERS


def explode_game_sides(games: DataFrame) -> DataFrame:
    """Explode each game into two rows, one from each team's perspective."""
    side_exprs = (
        {
            "side": f"'{side}'",
            "team": f"{side}_team",
            "opponent": f"{opponent_side}_team",
            "goals_for": f"{side}_score",
            "goals_against": f"{opponent_side}_score",
        }
        for side, opponent_side in (("home", "away"), ("away", "home"))
    )
    return explode_variants(games, *side_exprs)


def find_games_between(
    games: DataFrame, season: int, first_day: date, last_day: date
) -> DataFrame:
    """Return a season's games between `first_day` and `last_day`, inclusive."""
    predicate = (col("season") == season) & col("game_date").between(
        first_day, last_day
    )
    return games.filter(predicate).selectExpr(*GAMES.data_columns)


def find_team_games(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the games of each team in `teams.team`, from that team's perspective."""
    team_games = explode_game_sides(games).join(
        teams.select("team"), "team", "left_semi"
    )
    return team_games.selectExpr(
        "game_id",
        "side",
        "team",
        "opponent",
        "season",
        "game_date",
        "goals_for",
        "goals_against",
        "completed",
    )


def find_players(
    players: DataFrame,
    teams: DataFrame | None = None,
    positions: Sequence[str] | None = None,
) -> DataFrame:
    """Return players, optionally filtered by `teams.team`, `positions` or both."""
    if positions is not None:
        players = players.filter(col("position_code").isin(list(positions)))
    if teams is not None:
        players = players.join(teams.select("team"), "team", "left_semi")
    return players.selectExpr(*PLAYERS.data_columns)


def _resolve_teams(
    spark: SparkSession, data_dir: str, teams: Sequence[str] | None
) -> DataFrame:
    if teams is None:
        return read_table(spark, data_dir, "clubs")
    return create_keys_df(spark, "team", "string", teams)


@job
def games_by_date(
    spark: SparkSession,
    data_dir: str,
    season: int = CURRENT_SEASON,
    first_day: date = date(2026, 1, 1),
    last_day: date = date(2026, 3, 15),
) -> DataFrame:
    """List a season's games in a date range, whether or not they are completed."""
    return find_games_between(
        read_table(spark, data_dir, "games"), season, first_day, last_day
    )


@job
def games_by_team(
    spark: SparkSession, data_dir: str, teams: Sequence[str] | None = None
) -> DataFrame:
    """List home and away games from each team's perspective. Defaults to all teams in `clubs`."""
    games = read_table(spark, data_dir, "games")
    return find_team_games(games, _resolve_teams(spark, data_dir, teams))


@job
def players_by_team_position(
    spark: SparkSession,
    data_dir: str,
    teams: Sequence[str] | None = None,
    positions: Sequence[str] | None = ("D", "G"),
) -> DataFrame:
    """List players by team and position. Defaults to defensemen and goalies of all teams in `clubs`."""
    team_keys = _resolve_teams(spark, data_dir, teams)
    return find_players(read_table(spark, data_dir, "players"), team_keys, positions)
