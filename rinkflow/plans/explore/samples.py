"""Sample and count the contents of feed responses."""

from pyspark.sql import DataFrame, SparkSession

from rinkflow.functions.documents import element_count
from rinkflow.operators.reshape import union_all
from rinkflow.plans.ingest.players import roster_fields
from rinkflow.session import job
from rinkflow.sources.inputs import read_feed
from rinkflow.sources.responses import get_latest_documents, parse_valid_documents

SAMPLED_EVENT_TYPES = 6

# The game to sample when a weekly schedule yields no game id.
FALLBACK_GAME_ID = 2024021000

# The top-level array whose elements are counted for each feed.
COUNTED_ARRAYS = {
    "play_by_play": "plays",
    "shift_chart": "data",
    "daily_scores": "games",
}

# Maps each sampled feed to (path of nested arrays to its first element, fallback id).
FIRST_ID_PATHS = {
    "shift_chart": (("data",), None),
    "daily_scores": (("games",), None),
    "week_schedule": (("gameWeek", "games"), FALLBACK_GAME_ID),
}


def get_array_lengths(responses: DataFrame, array_field: str) -> DataFrame:
    """Return the length of a top-level array in each valid response, as `elements`."""
    lengths = parse_valid_documents(
        responses, f"{array_field} array<struct<>>"
    ).selectExpr(
        "source_table",
        "response_id",
        "request_path",
        "fetched_at",
        f"{element_count(f'doc.{array_field}')} AS elements",
    )
    return lengths.distinct()


def extract_first_ids(
    responses: DataFrame, array_path: tuple[str, ...], fallback_id: int | None
) -> DataFrame:
    """Extract one id per valid response, taking the first element at each level of `array_path`."""
    schema, element_expr = "id bigint", "doc"
    for array_field in reversed(array_path):
        schema = f"{array_field} array<struct<{schema}>>"
    for array_field in array_path:
        element_expr = f"get({element_expr}.{array_field}, 0)"
    samples = parse_valid_documents(responses, schema).selectExpr(
        "source_table",
        "response_id",
        "feed",
        f"coalesce({element_expr}.id, {'NULL' if fallback_id is None else fallback_id}) AS sample_id",
        f"{element_expr}.id IS NOT NULL AS found",
    )
    return samples.distinct()


def collect_event_types(responses: DataFrame) -> DataFrame:
    """Return the distinct event types in each game's latest play-by-play response."""
    latest_docs = get_latest_documents(
        responses, "plays array<struct<typeDescKey string>>", ["game_id"]
    )
    types_expr = "sort_array(array_compact(array_distinct(doc.plays.typeDescKey)))"
    return latest_docs.selectExpr("game_id", f"{types_expr} AS types").selectExpr(
        "game_id",
        "concat_ws(',', types) AS event_types",
        f"{element_count('types')} AS type_count",
    )


def first_plays_by_type(responses: DataFrame, type_count: int) -> DataFrame:
    """Return the first play of each of a game's first `type_count` event types.

    Only the latest response for each game is used.
    """
    schema = (
        "plays array<struct<eventId bigint, timeInPeriod string, typeDescKey string>>"
    )
    plays_with_types = get_latest_documents(responses, schema, ["game_id"]).selectExpr(
        "game_id",
        "doc.plays",
        "transform(doc.plays, play -> coalesce(play.typeDescKey, 'unknown')) AS types",
    )
    # `array_distinct` preserves the order of first occurrence.
    first_types_expr = f"posexplode(slice(array_distinct(types), 1, {type_count})) AS (seen, event_type)"
    return (
        plays_with_types.selectExpr("*", first_types_expr)
        .selectExpr("*", "int(array_position(types, event_type)) - 1 AS play_index")
        .selectExpr(
            "game_id",
            "seen + 1 AS sample_rank",
            "event_type",
            "play_index",
            "plays[play_index].eventId AS event_id",
            "plays[play_index].timeInPeriod AS time_in_period",
        )
    )


def first_roster_players(responses: DataFrame) -> DataFrame:
    """Return the first skater and the first goalie from each team's latest roster.

    The skater is the first forward, falling back to the first defenseman.
    """
    return get_latest_documents(
        responses, roster_fields("id bigint"), ["team"]
    ).selectExpr(
        "team",
        """coalesce(nullif(get(doc.forwards, 0).id, 0), nullif(get(doc.defensemen, 0).id, 0))
            AS skater_id""",
        "nullif(get(doc.goalies, 0).id, 0) AS goalie_id",
    )


@job
def count_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plays, shifts or games in each response to detect empty or incomplete documents."""
    counts = (
        get_array_lengths(read_feed(spark, data_dir, feed), array_field)
        for feed, array_field in COUNTED_ARRAYS.items()
    )
    return union_all(counts)


@job
def sample_first_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the first shift, scored game or scheduled game of each response for inspection."""
    samples = (
        extract_first_ids(read_feed(spark, data_dir, feed), array_path, fallback_id)
        for feed, (array_path, fallback_id) in FIRST_ID_PATHS.items()
    )
    return union_all(samples)


@job
def distinct_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct event types in each game's play-by-play feed."""
    return collect_event_types(read_feed(spark, data_dir, "play_by_play"))


@job
def sample_plays_by_type(
    spark: SparkSession, data_dir: str, type_count: int = SAMPLED_EVENT_TYPES
) -> DataFrame:
    """Sample the first play of each of the first `type_count` event types in every game."""
    return first_plays_by_type(read_feed(spark, data_dir, "play_by_play"), type_count)


@job
def sample_roster_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one skater and one goalie from each team's roster, as keys for tracking requests."""
    return first_roster_players(read_feed(spark, data_dir, "roster"))
