"""Team and player ratings adjusted for teammates and opponents."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rinkflow.folders import ScratchStore
from rinkflow.functions.hockey import FIVE_ON_FIVE
from rinkflow.operators.linear import SOLVER_STATE, solve_linear_system
from rinkflow.operators.reshape import aggregate, unnest
from rinkflow.plans.analytics.on_ice import build_attempt_lineups
from rinkflow.plans.analytics.teams import team_results
from rinkflow.session import cached, job
from rinkflow.sources.inputs import read_table, read_tables

TEAM_SEASON_KEY = ["season", "team"]

# As a prior, every team gets this many wins and as many losses against an opponent rated 1.
PRIOR_WINS = 5

# Relative convergence tolerances for the team ratings and the player impact loss.
RATING_TOLERANCE = 5e-4
LOSS_TOLERANCE = 9e-4

MAX_NEWTON_STEPS = 200

# L2 regularisation weight; it shrinks the impact of players with few attempts towards 0.
RIDGE_PENALTY = 50


def rate_teams(games: DataFrame) -> DataFrame:
    """Fit Bradley-Terry ratings per season: rating r beats rating q with probability r / (r + q).

    Newton's method maximises the likelihood over `strength`, the logarithm of the rating.
    """
    scratch = ScratchStore(games.sparkSession, "team-ratings")
    meetings = aggregate(
        team_results(games),
        [*TEAM_SEASON_KEY, "opponent"],
        games="count(*)",
        wins="count_if(won)",
    ).selectExpr("*", "0d AS strength", "0d AS opponent_strength")
    for _ in range(MAX_NEWTON_STEPS):
        meetings = scratch.save("meetings", meetings).selectExpr(
            "*", "1 / (1 + exp(opponent_strength - strength)) AS chance"
        )
        # `error` is an upper bound on the distance of any strength from its optimum.
        teams, metrics = scratch.save_and_measure(
            "teams",
            _build_newton_equations(meetings),
            error="max(abs(target) / greatest(prior_curvature, 1e-3))",
            squared_target="sum(target * target)",
        )
        if (metrics["error"] or 0) < RATING_TOLERANCE:
            scratch.keep_only("teams")
            return teams.selectExpr(
                *TEAM_SEASON_KEY, "games_played", "wins", "exp(strength) AS rating"
            )

        # The next Newton step corrects this one, so an approximate solution is enough.
        tolerance = 1e-3 * metrics["squared_target"]
        terms_fn = partial(_compute_opponent_terms, meetings)
        solved = solve_linear_system(
            teams,
            TEAM_SEASON_KEY,
            terms_fn,
            lambda residual, _: residual <= tolerance,
            scratch,
        )
        # A full step can overshoot far from the optimum, so scale it to keep every update within 1.
        step_scale = solved.selectExpr("greatest(max(abs(solution)), 1)").first()[0]
        strengths = solved.selectExpr(
            *TEAM_SEASON_KEY, f"strength + solution / {step_scale!r}d AS strength"
        )
        meetings = (
            meetings.select(*TEAM_SEASON_KEY, "opponent", "games", "wins")
            .join(strengths, TEAM_SEASON_KEY)
            .join(
                strengths.toDF("season", "opponent", "opponent_strength"),
                ["season", "opponent"],
            )
        )
    raise RuntimeError(f"The ratings did not settle in {MAX_NEWTON_STEPS} steps")


def _build_newton_equations(meetings: DataFrame) -> DataFrame:
    """Compute each team's gradient (`target`, wins minus expected) and curvature (`diagonal`)."""
    teams = aggregate(
        meetings,
        TEAM_SEASON_KEY,
        strength="max(strength)",
        games_played="sum(games)",
        wins="sum(wins)",
        expected="sum(games * chance)",
        curvature="sum(games * chance * (1 - chance))",
    )
    prior_curvature = f"{PRIOR_WINS} / (1 + cosh(strength))"
    return teams.selectExpr(
        *TEAM_SEASON_KEY,
        "strength",
        "games_played",
        "wins",
        f"wins - expected - {PRIOR_WINS} * tanh(strength / 2) AS target",
        f"{prior_curvature} AS prior_curvature",
        f"curvature + {prior_curvature} AS diagonal",
        f"curvature + {prior_curvature} AS own_weight",
    )


def _compute_opponent_terms(meetings: DataFrame, vector: DataFrame) -> DataFrame:
    opponents = meetings.join(
        vector.withColumnRenamed("team", "opponent"), ["season", "opponent"]
    )
    return opponents.selectExpr(
        *TEAM_SEASON_KEY, "-games * chance * (1 - chance) * value AS term"
    )


def rate_players(lineups: DataFrame, penalty: float = RIDGE_PENALTY) -> DataFrame:
    """Fit a ridge regression that predicts the shooting team from the players on the ice.

    For each attempt, the prediction is the shooting team's total impact minus the defending team's,
    with a target of 1. The loss is the squared error plus `penalty` times the squared impacts.
    """
    scratch = ScratchStore(lineups.sparkSession, "player-impact")
    lineup_counts = aggregate(
        lineups, ["for_players", "against_players"], attempts="count(*)"
    )
    matchups, metrics = scratch.save_and_measure(
        "matchups",
        lineup_counts.selectExpr("*", "monotonically_increasing_id() AS matchup"),
        attempts="sum(attempts)",
    )

    def has_converged(squared_residual: float, loss_reduction: float) -> bool:
        # The current loss is the attempt count minus `loss_reduction`. Bound its optimality gap.
        max_gap = squared_residual / penalty
        return max_gap <= LOSS_TOLERANCE * (
            metrics["attempts"] - loss_reduction - max_gap
        )

    with cached(matchups.repartition("matchup")) as partitioned:
        exploded = unnest(
            partitioned, "concat(for_players, against_players)", "player_id"
        )
        appearances = exploded.selectExpr(
            "matchup",
            "attempts",
            "player_id",
            "IF(element_index < array_size(for_players), 1, -1) AS sign",
        )
        equations = aggregate(
            appearances,
            ["player_id"],
            attempts_for="sum(IF(sign > 0, attempts, 0))",
            attempts_against="sum(IF(sign < 0, attempts, 0))",
            target="sum(sign * attempts)",
            diagonal=f"sum(attempts) + {penalty}d",
            own_weight=f"{penalty}d",
        )
        players = scratch.save("players", equations)
        terms_fn = partial(_compute_matchup_terms, appearances)
        solved = solve_linear_system(
            players, ["player_id"], terms_fn, has_converged, scratch
        )
    scratch.keep_only(SOLVER_STATE)
    return solved.selectExpr(
        "player_id", "attempts_for", "attempts_against", "solution AS impact"
    )


def _compute_matchup_terms(appearances: DataFrame, vector: DataFrame) -> DataFrame:
    """Compute each player's terms from a window sum per matchup, avoiding a pairwise self-join."""
    matchup_total = "sum(sign * value) OVER (PARTITION BY matchup)"
    joined = appearances.join(vector, "player_id")
    return joined.selectExpr("player_id", f"sign * attempts * {matchup_total} AS term")


@job
def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate teams per season from wins and losses, adjusting for opponent strength."""
    return rate_teams(read_table(spark, data_dir, "games"))


@job
def adjusted_player_impact(
    spark: SparkSession, data_dir: str, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Estimate each player's effect on five-on-five attempts, adjusting for the others on the ice.

    A positive impact means that the player increases their team's share of shot attempts.
    """
    plays, shifts = read_tables(spark, data_dir, "plays", "shifts")
    return rate_players(
        build_attempt_lineups(plays.filter(FIVE_ON_FIVE), shifts), penalty
    )
