"""Project season results from the current standings and remaining schedule."""

from pyspark.sql import DataFrame, SparkSession

from rinkflow.defaults import CURRENT_SEASON
from rinkflow.functions.hockey import DECIDED_GAME
from rinkflow.operators.reshape import aggregate, union_all
from rinkflow.plans.analytics.teams import compute_standings
from rinkflow.plans.lookups.games import explode_game_sides
from rinkflow.plans.models.ratings import rate_teams
from rinkflow.session import job
from rinkflow.sources.inputs import read_tables

# With this many trials, the standard error of an estimated probability is at most 0.0056.
NUM_SIMULATIONS = 8192


def project_season(
    games: DataFrame, clubs: DataFrame, num_trials: int = NUM_SIMULATIONS
) -> DataFrame:
    """Compute each team's expected final points and first-place probability from one season's games.

    Expected points are exact; probabilities come from `num_trials` Monte Carlo trials. Random values
    are hashes of game and trial, so both teams share an outcome and results are deterministic.
    """
    overtime_rate_expr = "coalesce(avg(double(overtime <=> true)), 0)"
    (overtime_rate,) = games.filter(DECIDED_GAME).selectExpr(overtime_rate_expr).first()
    ratings = rate_teams(games)
    remaining_games = games.filter("NOT completed AND home_team != away_team")
    for side in ("home", "away"):
        side_ratings = ratings.selectExpr(
            f"team AS {side}_team", f"rating AS {side}_rating"
        )
        remaining_games = remaining_games.join(
            side_ratings, f"{side}_team", "left"
        ).fillna(1.0, f"{side}_rating")
    remaining_team_games = explode_game_sides(remaining_games).selectExpr(
        "team",
        "game_id",
        "side = 'home' AS is_home",
        "home_rating / (home_rating + away_rating) AS home_chance",
    )
    projection_inputs = union_all(
        [remaining_team_games, compute_standings(games, clubs).select("team", "points")]
    )
    projection_inputs = projection_inputs.join(
        clubs.select("team", "league_id"), "team", "left"
    )

    win_prob_expr = "IF(is_home, home_chance, 1 - home_chance)"
    team_projections = aggregate(
        projection_inputs,
        ["team", "league_id"],
        points="coalesce(sum(points), 0)",
        games_left="count(game_id)",
        expected_points=f"sum(coalesce(points, 2 * {win_prob_expr} + (1 - {win_prob_expr}) * {overtime_rate!r}d))",
    )
    probabilities = _simulate_first_place_probabilities(
        projection_inputs, overtime_rate, num_trials
    )
    return team_projections.join(probabilities, "team", "left").fillna(
        0.0, "first_place_chance"
    )


def _simulate_first_place_probabilities(
    projection_inputs: DataFrame, overtime_rate: float, num_trials: int
) -> DataFrame:
    def build_uniform_expr(salt: str) -> str:
        return f"(xxhash64(game_id, trial, '{salt}') / pow(2, 64) + 0.5)"

    points_expr = f"""CASE
        WHEN game_id IS NULL THEN points
        WHEN ({build_uniform_expr("winner")} < home_chance) = is_home THEN 2
        ELSE int({build_uniform_expr("overtime")} < {overtime_rate!r}d) END"""
    # The small input explodes into many trials, so repartition first to parallelize the work.
    num_partitions = int(
        projection_inputs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    trials = projection_inputs.repartition(
        num_partitions, "team", "game_id"
    ).selectExpr("*", f"explode(sequence(1, {num_trials})) AS trial")
    final_points = aggregate(
        trials, ["league_id", "team", "trial"], total=f"sum({points_expr})"
    )
    partition_clause = "PARTITION BY league_id, trial"
    ranked = final_points.selectExpr(
        "*", f"rank() OVER ({partition_clause} ORDER BY total DESC) AS place"
    )
    leaders = ranked.filter("place = 1").selectExpr(
        "team", f"count(*) OVER ({partition_clause}) AS tied"
    )
    # Use decimals so the sum does not depend on aggregation order.
    share_expr = "cast(1 / tied AS decimal(20, 18))"
    return aggregate(
        leaders,
        ["team"],
        first_place_chance=f"double(sum({share_expr})) / {num_trials}",
    )


@job
def season_outlook(
    spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """Project each team's expected final points and probability of finishing first in its league.

    Win probabilities come from `team_strength_ratings`. The loser earns a point with probability
    equal to the season's overtime rate, and teams tied for first place split the credit equally.
    """
    games, clubs = read_tables(spark, data_dir, "games", "clubs")
    return project_season(games.filter(f"season = {season}"), clubs)
