"""Expected goals and home win probability models, trained on prior seasons."""

from pyspark.sql import DataFrame, SparkSession

from rinkflow.defaults import CURRENT_SEASON
from rinkflow.folders import ScratchStore
from rinkflow.functions.frames import PRECEDING_ROWS_FRAME
from rinkflow.functions.hockey import DECIDED_GAME, NET_X, UNBLOCKED_SHOT
from rinkflow.operators.classifier import ChanceModel, measure_chances
from rinkflow.operators.reshape import aggregate, alias_expressions
from rinkflow.plans.analytics.players import with_season
from rinkflow.plans.analytics.shots import attempts_in_context
from rinkflow.plans.lookups.games import explode_game_sides
from rinkflow.session import job
from rinkflow.sources.inputs import read_table, read_tables
from rinkflow.warehouse import Warehouse

RINK_LENGTH_FEET = 200

# Distance in feet along the rink to the target goal line (the far one for defensive-zone shots).
_SHOT_DEPTH_EXPR = f"({NET_X} - IF(zone_code = 'D', -1, 1) * abs(int(x_coord)))"
_SHOT_DISTANCE_EXPR = f"IF(x_coord IS NULL OR y_coord IS NULL, 0, least(hypot({_SHOT_DEPTH_EXPR}, y_coord), {RINK_LENGTH_FEET}))"

# To avoid target leakage, no feature uses the shot's outcome. Wrist shot is the baseline shot type.
SHOT_FEATURES = {
    "feet": _SHOT_DISTANCE_EXPR,
    "log_feet": f"ln(1 + {_SHOT_DISTANCE_EXPR})",
    "angle": f"atan2(abs(int(y_coord)), {_SHOT_DEPTH_EXPR})",
    "unlocated": "x_coord IS NULL OR y_coord IS NULL",
    "is_rebound": "rebound",
    "power_play": "strength = 'PP'",
    "short_handed": "strength = 'SH'",
    "empty_net": "strength = 'SH' AND (situation_code LIKE '0%' OR situation_code LIKE '%0')",
    "three_on_three": "situation_code = '1331'",
    "slap_shot": "shot_type = 'slap'",
    "snap_shot": "shot_type = 'snap'",
    "backhand": "shot_type = 'backhand'",
    "redirected": "shot_type IN ('tip-in', 'deflected')",
    "wrap_around": "shot_type = 'wrap-around'",
}

GAME_FEATURES = ("margin_gap", "record_gap")

# Pseudo-count of tied games added to each team's history, shrinking small samples toward zero.
PRIOR_GAMES = 10

# Cap on goal margins. Larger margins add no signal about a team and are likely data errors.
MAX_MARGIN = 5


def build_shot_features(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Return the season, `is_goal` label and features for each unblocked attempt in a known game."""
    shots = with_season(attempts_in_context(plays).filter(UNBLOCKED_SHOT), games)
    return shots.selectExpr(
        "game_id",
        "event_id",
        "season",
        "event_type = 'goal' AS is_goal",
        *alias_expressions(SHOT_FEATURES),
    )


def build_game_features(games: DataFrame) -> DataFrame:
    """Return each game's `home_won` label and the differences in team results over all earlier dates.

    Results are pre-aggregated by team and date, limiting each window partition to one row per day.
    """
    margin_expr = (
        f"least(greatest(int(goals_for) - goals_against, -{MAX_MARGIN}), {MAX_MARGIN})"
    )
    team_games = explode_game_sides(games).selectExpr(
        "*", f"IF({DECIDED_GAME}, {margin_expr}, NULL) AS margin"
    )
    daily_results = aggregate(
        team_games,
        ["team", "game_date"],
        decided="count(margin)",
        margin="sum(margin)",
        record="sum(sign(margin))",
    )
    prior_window = f"OVER (PARTITION BY team ORDER BY game_date {PRECEDING_ROWS_FRAME})"
    average_exprs = ", ".join(
        f"coalesce(sum({column}) {prior_window} / (sum(decided) {prior_window} + {PRIOR_GAMES}), 0) AS {column}"
        for column in ("margin", "record")
    )
    team_history = daily_results.selectExpr(
        "team", "game_date", f"struct({average_exprs}) AS past"
    )
    for side in ("home", "away"):
        side_history = team_history.withColumnsRenamed(
            {"team": f"{side}_team", "past": side}
        )
        games = games.join(side_history, [f"{side}_team", "game_date"])
    return games.selectExpr(
        "game_id",
        "season",
        f"IF({DECIDED_GAME}, home_score > away_score, NULL) AS home_won",
        "home.margin - away.margin AS margin_gap",
        "home.record - away.record AS record_gap",
    )


@job
def expected_goals_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Predict the goal probability of each unblocked shot, training on seasons before `season`.

    The model is saved under `models/expected_goals`, with its log loss and ROC AUC
    on the holdout seasons.
    """
    features = build_shot_features(*read_tables(spark, data_dir, "plays", "games"))
    shots = ScratchStore(spark, "expected-goals").save("shots", features)
    shots = shots.selectExpr("*", f"season >= {season:d} AS held_out")
    model = ChanceModel.fit(
        shots.filter("NOT held_out"), list(SHOT_FEATURES), "is_goal"
    )
    predictions = model.score(shots, "goal_chance")
    holdout_metrics = measure_chances(
        predictions.filter("held_out"), "goal_chance", "is_goal"
    )
    Warehouse(spark, output_dir).models("expected_goals").save(model, holdout_metrics)
    return predictions.select(
        "game_id", "event_id", "held_out", "is_goal", "goal_chance"
    )


@job
def game_winner_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Predict home win probability for each game in `season`, played or not, training on prior seasons.

    The model is saved under `models/game_winner`, with its log loss and ROC AUC
    on the season's decided games.
    """
    features = build_game_features(read_table(spark, data_dir, "games"))
    games = ScratchStore(spark, "game-winner").save("games", features)
    training_games = games.filter(f"season < {season:d} AND home_won IS NOT NULL")
    model = ChanceModel.fit(training_games, GAME_FEATURES, "home_won")
    predictions = model.score(games.filter(f"season = {season:d}"), "home_chance")
    holdout_metrics = measure_chances(predictions, "home_chance", "home_won")
    Warehouse(spark, output_dir).models("game_winner").save(model, holdout_metrics)
    return predictions.select("game_id", "home_won", "home_chance")
