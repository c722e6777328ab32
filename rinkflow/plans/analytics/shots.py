"""Shot attempt analytics: team shares, shot locations and preceding-play context."""

from pyspark.sql import DataFrame, SparkSession

from rinkflow.functions.hockey import SHOT_ATTEMPT, NOT_SHOOTOUT, UNBLOCKED_ATTEMPT
from rinkflow.functions.times import parse_clock_seconds
from rinkflow.operators.reshape import aggregate
from rinkflow.operators.sequences import CHUNK_ROWS, ChunkedWindow, lag_row, running_sum
from rinkflow.session import job
from rinkflow.sources.inputs import read_table

CELL_FEET = 5
REBOUND_SECONDS = 3

# Sort key for plays within a game. `play_order` is `sort_order` with nulls last.
PLAY_ORDER = ("period_number", "play_order", "event_id")


def compute_attempt_shares(plays: DataFrame) -> DataFrame:
    """Compute attempt counts by outcome and the attempt share per game and shooting team."""
    attempts = plays.filter(f"{SHOT_ATTEMPT} AND event_owner_team_id IS NOT NULL")
    team_counts = aggregate(
        attempts.withColumnRenamed("event_owner_team_id", "team_id"),
        ["game_id", "team_id"],
        attempts="count(*)",
        unblocked="count_if(event_type != 'blocked-shot')",
        on_goal="count_if(event_type IN ('shot-on-goal', 'goal'))",
        goals="count_if(event_type = 'goal')",
        pp_goals="count_if(event_type = 'goal' AND strength = 'PP')",
        sh_goals="count_if(event_type = 'goal' AND strength = 'SH')",
    )
    game_total = "sum(attempts) OVER (PARTITION BY game_id)"
    return team_counts.selectExpr(
        "*",
        f"{game_total} - attempts AS attempts_against",
        f"attempts / {game_total} AS attempt_share",
    )


def build_shot_grid(plays: DataFrame, cell_feet: int = CELL_FEET) -> DataFrame:
    """Bin unblocked offensive-zone attempts by shot type and cell, normalized to one rink end."""
    binned_shots = plays.filter(
        f"{UNBLOCKED_ATTEMPT} AND zone_code = 'O' AND x_coord IS NOT NULL AND y_coord IS NOT NULL"
    ).selectExpr(
        "coalesce(shot_type, 'unknown') AS shot_type",
        f"int(floor(IF(x_coord < 0, -1, 1) * x_coord / {cell_feet})) AS cell_x",
        f"int(floor(IF(x_coord < 0, -1, 1) * y_coord / {cell_feet})) AS cell_y",
        "event_type = 'goal' AS scored",
        "distance",
    )
    return aggregate(
        binned_shots,
        ["shot_type", "cell_x", "cell_y"],
        shots="count(*)",
        goals="count_if(scored)",
        goal_rate="count_if(scored) / count(*)",
        mean_distance="avg(distance)",
    )


def attempts_in_context(plays: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Enrich each shot attempt with the previous play and the score state.

    `previous_type` and `seconds_since` describe the previous play in the period. `rebound` flags
    an attempt shortly after a saved shot by the same team. `owner_lead` is the shooting team's
    lead before the shot.
    """
    timed_plays = plays.selectExpr(
        "*",
        f"coalesce(bigint(sort_order), {2**31}) AS play_order",
        f"{parse_clock_seconds('time_in_period')} AS second",
    )
    goals = running_sum(f"IF(event_type = 'goal' AND {NOT_SHOOTOUT}, 1, 0)")
    previous_play = lag_row(
        "period_number", "event_type", "event_owner_team_id", "second"
    )
    attributed_goals = running_sum(f"IF(event_owner_team_id IS NULL, 0, {goals.value})")
    game_window = ChunkedWindow(timed_plays, ["game_id"], PLAY_ORDER, chunk_rows)
    attempts = game_window.look_back(
        timed_plays, previous=previous_play, all_goals=attributed_goals
    ).filter(SHOT_ATTEMPT)
    attempts = game_window.look_back(
        attempts, apart_by=["event_owner_team_id"], own_goals=goals
    )

    is_same_period = "previous.period_number = period_number"
    is_rebound = f"""{is_same_period} AND previous.event_type = 'shot-on-goal'
        AND previous.event_owner_team_id = event_owner_team_id
        AND second - previous.second BETWEEN 0 AND {REBOUND_SECONDS}"""
    return attempts.selectExpr(
        *plays.columns,
        "second",
        f"IF({is_same_period}, previous.event_type, NULL) AS previous_type",
        f"IF({is_same_period}, second - previous.second, NULL) AS seconds_since",
        f"coalesce({is_rebound}, false) AS rebound",
        "IF(event_owner_team_id IS NULL, NULL, 2 * own_goals - all_goals) AS owner_lead",
    )


@job
def shot_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the previous play, a rebound flag and the shooting team's lead for every attempt."""
    attempts = attempts_in_context(read_table(spark, data_dir, "plays"))
    return attempts.select(
        "game_id", "event_id", "previous_type", "seconds_since", "rebound", "owner_lead"
    )


@job
def team_shot_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's shot attempt share and special-teams goals per game."""
    return compute_attempt_shares(read_table(spark, data_dir, "plays"))


@job
def shot_map(
    spark: SparkSession, data_dir: str, cell_feet: int = CELL_FEET
) -> DataFrame:
    """Compute shot counts and goal rates by shot type on a grid (five-foot cells by default)."""
    return build_shot_grid(read_table(spark, data_dir, "plays"), cell_feet)
