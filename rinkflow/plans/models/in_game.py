"""Model the home team's in-game win probability after each play."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rinkflow.defaults import CURRENT_SEASON
from rinkflow.folders import ScratchStore
from rinkflow.functions.hockey import (
    SHOT_ATTEMPT,
    DECIDED_GAME,
    NOT_SHOOTOUT,
    strength_state,
)
from rinkflow.functions.times import parse_clock_seconds
from rinkflow.operators.classifier import ChanceModel, measure_chances
from rinkflow.operators.reshape import aggregate, alias_expressions
from rinkflow.operators.sequences import (
    CHUNK_ROWS,
    ChunkedWindow,
    running_max,
    running_sum,
)
from rinkflow.plans.analytics.shots import PLAY_ORDER
from rinkflow.plans.models.predictions import MAX_MARGIN
from rinkflow.session import job, run_concurrently
from rinkflow.sources.inputs import read_tables
from rinkflow.warehouse import Warehouse

PERIOD_SECONDS = 1200
REGULATION_PERIODS = 3

# The scoring rate is roughly constant, so the standard deviation of remaining goals scales with
# sqrt(time remaining). The lead is normalized by this, adding a minute to avoid division by zero.
STATE_FEATURES = {
    "lead": "lead",
    "lead_for_time": "lead / sqrt(share_left + 1 / 60)",
    "attempt_edge": "attempt_lead / (attempts + 20) * sqrt(share_left)",
    "extra_skater": "decode(home_strength, 'PP', 1, 'SH', -1, 0) * share_left",
    "time_left": "sqrt(share_left)",
}

# Slices of the holdout set on which the model is evaluated.
EVALUATION_SLICES = {
    "overall": "true",
    **{
        f"period_{period}": f"period_number = {period}"
        for period in range(1, REGULATION_PERIODS + 1)
    },
    "overtime": f"period_number > {REGULATION_PERIODS}",
}


def build_game_states(
    plays: DataFrame, games: DataFrame, clubs: DataFrame, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Build game state features after each play of a decided game, excluding shootouts.

    The lead comes from the latest goal with a reported score, falling back to a running goal count
    by event owner. Plays with an unparseable clock default to the midpoint of their period.
    """
    decided_games = games.filter(DECIDED_GAME).selectExpr(
        "*", "home_score > away_score AS home_won"
    )
    team_ids = aggregate(clubs, ["team"], team_id="min(team_id)")
    for side in "home", "away":
        decided_games = decided_games.join(
            team_ids.toDF(f"{side}_team", f"{side}_id"), f"{side}_team", "left"
        )
    outcomes = decided_games.select(
        "game_id", "season", "home_won", "home_id", "away_id"
    )
    game_plays = plays.filter(NOT_SHOOTOUT).join(outcomes, "game_id")
    game_plays = game_plays.selectExpr(
        "*",
        f"coalesce(bigint(sort_order), {2**31}) AS play_order",
        "CASE event_owner_team_id WHEN home_id THEN 1 WHEN away_id THEN -1 ELSE 0 END AS sign",
    )
    margin_expr = "int(home_score) - away_score"
    running_aggs = {
        "stated": running_max(f"""IF(event_type = 'goal' AND {margin_expr} IS NOT NULL,
                struct({", ".join(PLAY_ORDER)}, {margin_expr} AS lead), NULL)"""),
        "counted_lead": running_sum("IF(event_type = 'goal', sign, 0)"),
        "attempt_lead": running_sum(f"IF({SHOT_ATTEMPT}, sign, 0)"),
        "attempts": running_sum(f"IF({SHOT_ATTEMPT}, abs(sign), 0)"),
    }
    pre_play_states = ChunkedWindow(
        game_plays, ["game_id"], PLAY_ORDER, chunk_rows
    ).look_back(game_plays, **running_aggs)
    post_play_exprs = {
        name: agg.combine.format(earlier=name, later=agg.value)
        for name, agg in running_aggs.items()
    }
    lead_expr = "coalesce(stated.lead, counted_lead)"
    period_progress = f"least(coalesce(({parse_clock_seconds('time_in_period')}) / {PERIOD_SECONDS}, 0.5), 1)"
    states = pre_play_states.selectExpr(
        *game_plays.columns, *alias_expressions(post_play_exprs)
    ).selectExpr(
        "*",
        f"{strength_state('situation_code', 'true')} AS home_strength",
        f"least(greatest({lead_expr}, -{MAX_MARGIN}), {MAX_MARGIN}) AS lead",
        f"least(greatest(1 - (int(period_number) - 1 + {period_progress}) / {REGULATION_PERIODS}, 0), 1) AS share_left",
    )
    base_columns = "game_id", "event_id", "season", "period_number", "home_won"
    return states.selectExpr(*base_columns, *alias_expressions(STATE_FEATURES))


@job
def in_game_win_chance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Predict the home win probability after each play, training on seasons before `season`.

    The model is saved under `models/in_game_win_chance`, with its log loss and ROC AUC
    on the holdout games, overall and per period.
    """
    features = build_game_states(
        *read_tables(spark, data_dir, "plays", "games", "clubs")
    )
    states = ScratchStore(spark, "game-states").save("states", features)
    states = states.selectExpr("*", f"season >= {season:d} AS held_out")
    model = ChanceModel.fit(
        states.filter("NOT held_out"), list(STATE_FEATURES), "home_won"
    )
    predictions = model.score(states, "home_chance")
    evaluation_tasks = (
        partial(
            measure_chances,
            predictions.filter(f"held_out AND {predicate}"),
            "home_chance",
            "home_won",
        )
        for predicate in EVALUATION_SLICES.values()
    )
    holdout_metrics = dict(
        zip(EVALUATION_SLICES, run_concurrently(spark, *evaluation_tasks))
    )
    Warehouse(spark, output_dir).models("in_game_win_chance").save(
        model, holdout_metrics
    )
    return predictions.select(
        "game_id", "event_id", "held_out", "home_won", "home_chance"
    )
