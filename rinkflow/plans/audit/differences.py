"""Reconciliation of stored tables against the source feeds."""

from pyspark.sql import DataFrame, SparkSession

from rinkflow.folders import ScratchStore
from rinkflow.functions.hockey import is_finished
from rinkflow.operators.dedup import last_per_key
from rinkflow.operators.reshape import aggregate, explode_variants
from rinkflow.plans.analytics.players import count_player_stats
from rinkflow.plans.derived.boxscores import skater_lines
from rinkflow.plans.ingest.games import SCHEDULE_LOADER
from rinkflow.plans.ingest.plays import PLAY_LOADER
from rinkflow.plans.ingest.work_list import of_games, semi_join_on_game
from rinkflow.session import job
from rinkflow.sources.inputs import read_unretracted, read_table, read_tables
from rinkflow.sources.responses import FETCH_ORDER, parse_valid_documents
from rinkflow.specs import PLAYS

SCHEDULE_COLUMNS = ("game_date", "start_time", "venue")

# Maps each reconcilable boxscore stat to its name when recomputed from plays.
RECONCILED_STATS = {
    "goals": "goals",
    "assists": "assists",
    "sog": "shots_on_goal",
    "hits": "hits",
}

PLAYER_COLUMNS = [
    name
    for name in PLAYS.data_columns
    if name.endswith("player_id") or name == "goalie_in_net_id"
]


def get_latest_play_response_ids(responses: DataFrame) -> DataFrame:
    """Return the ID of each game's latest response with plays, without parsing play fields."""
    parsed = parse_valid_documents(
        responses, "homeTeam struct<id bigint>, plays array<struct<>>"
    )
    with_plays = parsed.filter(
        "doc.homeTeam.id IS NOT NULL AND array_size(doc.plays) > 0"
    )
    return last_per_key(with_plays, ["game_id"], FETCH_ORDER).select(
        "game_id", "response_id"
    )


def diff_plays(plays: DataFrame, responses: DataFrame) -> DataFrame:
    """Diff each stored game's plays against its latest response that contains plays."""
    scratch = ScratchStore(plays.sparkSession, "play-corrections")
    latest_ids = scratch.save(
        "latest", semi_join_on_game(get_latest_play_response_ids(responses), plays)
    )
    staged = PLAY_LOADER.preview(responses.join(latest_ids, "response_id", "left_semi"))
    source_plays = last_per_key(
        staged.filter("event_id IS NOT NULL"), PLAYS.key, ["element_index"]
    )
    stored_plays = of_games(plays, latest_ids)

    compare_cols = sorted(PLAYS.updatable)
    values_struct = f"struct({', '.join(compare_cols)})"
    joined = stored_plays.selectExpr(*PLAYS.key, f"{values_struct} AS stored").join(
        source_plays.selectExpr(*PLAYS.key, f"{values_struct} AS listed"),
        list(PLAYS.key),
        "full",
    )
    changed_cols_sql = ", ".join(
        f"IF(stored.{name} <=> listed.{name}, NULL, '{name}')" for name in compare_cols
    )
    return joined.filter("NOT stored <=> listed").selectExpr(
        *PLAYS.key,
        """CASE WHEN stored IS NULL THEN 'added' WHEN listed IS NULL THEN 'withdrawn'
            ELSE 'changed' END AS change_kind""",
        f"IF(stored IS NULL OR listed IS NULL, NULL, concat_ws(',', {changed_cols_sql})) AS changed_columns",
    )


def diff_schedules(games: DataFrame, staged: DataFrame) -> DataFrame:
    """Return one row per game and schedule column whose latest staged and stored values differ."""
    latest_schedules = last_per_key(
        staged, ["game_id"], ["fetched_at", "season"]
    ).selectExpr(
        "game_id", "fetched_at", f"struct({', '.join(SCHEDULE_COLUMNS)}) AS listed"
    )
    column_variants = (
        {
            "column_name": f"'{name}'",
            "stored_value": f"string({name})",
            "listed_value": f"listed.{name}",
        }
        for name in SCHEDULE_COLUMNS
    )
    return (
        explode_variants(games.join(latest_schedules, "game_id"), *column_variants)
        .filter("NOT stored_value <=> listed_value")
        .select("game_id", "column_name", "stored_value", "listed_value", "fetched_at")
    )


def boxscore_differences(boxscore_lines: DataFrame, plays: DataFrame) -> DataFrame:
    """Return one row per final boxscore skater stat that differs from the count in `plays`."""
    stats = list(RECONCILED_STATS.values())
    play_stats = count_player_stats(plays, ["game_id"], stats).selectExpr(
        "game_id", "player_id", f"struct({', '.join(stats)}) AS recounted"
    )
    final_lines = semi_join_on_game(
        boxscore_lines.filter(is_finished("game_state")), plays
    )
    stat_variants = (
        {
            "stat_name": f"'{boxscore_col}'",
            "boxscore_value": boxscore_col,
            "plays_value": f"coalesce(recounted.{stat}, 0)",
        }
        for boxscore_col, stat in RECONCILED_STATS.items()
    )
    return (
        explode_variants(
            final_lines.join(play_stats, ["game_id", "player_id"], "left"),
            *stat_variants,
        )
        .filter("boxscore_value != plays_value")
        .select("game_id", "player_id", "stat_name", "boxscore_value", "plays_value")
    )


def find_unmatched_player_ids(
    plays: DataFrame, shifts: DataFrame, players: DataFrame
) -> DataFrame:
    """Count play references, shift references and games for each ID missing from `players`."""
    play_references = plays.selectExpr(
        "game_id",
        f"explode(array({', '.join(PLAYER_COLUMNS)})) AS player_id",
        "true AS in_play",
    ).filter("player_id IS NOT NULL")
    references = play_references.unionByName(
        shifts.selectExpr("game_id", "player_id", "false AS in_play")
    )
    reference_counts = aggregate(
        references,
        ["player_id"],
        play_mentions="count_if(in_play)",
        shift_mentions="count_if(NOT in_play)",
        game_count="count(DISTINCT game_id)",
        last_game_id="max(game_id)",
    )
    return reference_counts.join(players.select("player_id"), "player_id", "left_anti")


@job
def play_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report plays that the feed has added, changed or withdrawn since the game was loaded.

    Loads never delete rows, so withdrawals are visible only in this report.
    """
    responses = read_unretracted(spark, data_dir, "raw_plays")
    return diff_plays(read_table(spark, data_dir, "plays"), responses)


@job
def stale_schedule_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored games whose date, time or venue has changed; loads never update these columns."""
    staged = SCHEDULE_LOADER.preview(read_unretracted(spark, data_dir, "raw_schedules"))
    return diff_schedules(read_table(spark, data_dir, "games"), staged)


@job
def reconcile_boxscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check skaters' goals, assists, shots and hits in final boxscores against the stored plays."""
    boxscore_lines = skater_lines(read_unretracted(spark, data_dir, "raw_boxscores"))
    return boxscore_differences(boxscore_lines, read_table(spark, data_dir, "plays"))


@job
def unknown_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players in plays or shifts missing from `players`, which comes from current rosters."""
    return find_unmatched_player_ids(
        *read_tables(spark, data_dir, "plays", "shifts", "players")
    )
