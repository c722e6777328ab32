"""League standings and team form."""

from pyspark.sql import DataFrame, SparkSession

from rinkflow.functions.frames import PRECEDING_ROWS_FRAME
from rinkflow.functions.hockey import DECIDED_GAME
from rinkflow.operators.joins import join_aggregated
from rinkflow.operators.reshape import aggregate
from rinkflow.operators.sequences import (
    CHUNK_ROWS,
    ChunkedWindow,
    running_max,
    lag_values,
    running_sum,
)
from rinkflow.plans.lookups.games import explode_game_sides
from rinkflow.session import job
from rinkflow.sources.inputs import read_table, read_tables

RECENT_FORM_GAMES = 10


def team_results(games: DataFrame) -> DataFrame:
    """Return one row per decided game and team, with a `won` flag and the goal `margin`."""
    return explode_game_sides(games.filter(DECIDED_GAME)).selectExpr(
        "*",
        "goals_for > goals_against AS won",
        "bigint(goals_for) - goals_against AS margin",
    )


def compute_standings(games: DataFrame, clubs: DataFrame) -> DataFrame:
    """Compute each team's season record and league rank. Teams not in `clubs` rank together."""
    totals = aggregate(
        team_results(games),
        ["season", "team"],
        games_played="count(*)",
        wins="count_if(won)",
        overtime_losses="count_if(NOT won AND overtime)",
        goals_for="sum(goals_for)",
        goals_against="sum(goals_against)",
    )
    teams = totals.join(clubs.select("team", "league_id"), "team", "left").selectExpr(
        "*",
        """struct(season, league_id, 2 * wins + overtime_losses AS points, wins,
            goals_for - goals_against AS margin) AS standing""",
    )
    # Rank distinct standings to keep the window partition small regardless of league size.
    higher_ranked_count = f"""sum(teams) OVER (
        PARTITION BY standing.season, standing.league_id ORDER BY standing DESC {PRECEDING_ROWS_FRAME})"""
    ranks = aggregate(teams, ["standing"], teams="count(*)").selectExpr(
        "standing", f"int(1 + coalesce({higher_ranked_count}, 0)) AS league_rank"
    )
    return join_aggregated(teams, ranks, ["standing"]).selectExpr(
        "season",
        "team",
        "league_id",
        "games_played",
        "wins",
        "games_played - wins - overtime_losses AS losses",
        "overtime_losses",
        "standing.points",
        "goals_for",
        "goals_against",
        "league_rank",
    )


def form_at_each_game(games: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Compute rest days, record over the previous ten games and streak per decided game and team."""
    results = team_results(games).select(
        "game_id", "team", "season", "game_date", "won", "margin"
    )
    season_window = ChunkedWindow(
        results, ["season", "team"], ["game_date", "game_id"], chunk_rows
    )
    results = season_window.with_chunk(results)
    numbered_results = season_window.look_back(
        results,
        games_before=running_sum("1"),
        previous_date=running_max("game_date"),
        margins=lag_values("margin", RECENT_FORM_GAMES),
    ).selectExpr(
        *results.columns,
        "games_before + 1 AS game_number",
        "datediff(game_date, previous_date) AS rest_days",
        "bigint(array_size(filter(margins, earlier -> earlier > 0))) AS prior_wins",
        "aggregate(margins, 0L, (total, earlier) -> total + earlier) AS prior_goal_diff",
    )
    return season_window.look_back(
        numbered_results,
        last_win=running_max("IF(won, game_number, NULL)"),
        last_defeat=running_max("IF(won, NULL, game_number)"),
    ).selectExpr(
        "game_id",
        "team",
        "season",
        "game_number",
        "won",
        "rest_days",
        "prior_wins",
        "prior_goal_diff",
        """IF(won, game_number - coalesce(last_defeat, 0), coalesce(last_win, 0) - game_number)
            AS streak""",
    )


@job
def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute league standings for each season.

    A win is worth two points and an overtime loss one. Teams are ranked by points, then wins, then
    goal difference, and share a rank if all three are equal.
    """
    return compute_standings(*read_tables(spark, data_dir, "games", "clubs"))


@job
def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's rest days, last-ten record and streak for every decided game."""
    return form_at_each_game(read_table(spark, data_dir, "games"))
