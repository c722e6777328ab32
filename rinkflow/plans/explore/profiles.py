"""Profile the top-level JSON structure of each feed's documents."""

from pyspark.sql import DataFrame, SparkSession

from rinkflow.functions.documents import json_members, json_type, json_value
from rinkflow.operators.reshape import aggregate
from rinkflow.session import job
from rinkflow.sources.inputs import read_responses
from rinkflow.sources.responses import IS_SUCCESSFUL

MAX_DISPLAYED_KEYS = 8

_RESPONSE_COLUMNS = ("source_table", "response_id", "feed")


def count_top_level_types(responses: DataFrame) -> DataFrame:
    """Count documents by feed, top-level key and JSON type.

    A body that is valid JSON but not an object is counted under the key `(root)`.
    """
    members_expr = (
        f"coalesce({json_members('body')}, map('(root)', {json_value('body')}))"
    )
    key_types = (
        responses.filter(IS_SUCCESSFUL)
        .selectExpr(*_RESPONSE_COLUMNS, f"explode({members_expr}) AS (json_key, value)")
        .filter("value IS NOT NULL")
        .selectExpr(
            *_RESPONSE_COLUMNS, "json_key", f"{json_type('value')} AS json_type"
        )
    )
    return aggregate(
        key_types.distinct(), ["feed", "json_key", "json_type"], documents="count(*)"
    )


def profile_containers(responses: DataFrame, shown_keys: int) -> DataFrame:
    """Profile each feed's top-level objects and arrays, reporting first keys and array lengths.

    For an array, the keys are taken from its first element.
    """
    # A variant distinguishes an object or array from a string that looks like one, but does not
    # preserve key order. Parse the same members as strings to recover the order.
    members_expr = f"""map_values(map_zip_with(
        {json_members("body")},
        from_json(body, 'map<string, string>'),
        (json_key, value, text) -> struct(json_key, {json_type("value")} AS json_type, text)))"""
    containers = (
        responses.filter(IS_SUCCESSFUL)
        .selectExpr(*_RESPONSE_COLUMNS, f"inline({members_expr})")
        .filter("json_type IN ('object', 'array')")
    )
    first_object_expr = r"""CASE
        WHEN json_type = 'object' THEN text
        WHEN text RLIKE r'^\[\s*\{' THEN get_json_object(text, '$[0]') END"""
    profiles = containers.selectExpr(
        *_RESPONSE_COLUMNS,
        "json_key",
        "json_type",
        f"concat_ws(',', slice(json_object_keys({first_object_expr}), 1, {shown_keys})) AS first_keys",
        "IF(json_type = 'array', bigint(json_array_length(text)), NULL) AS length",
    )
    return aggregate(
        profiles.distinct(),
        ["feed", "json_key", "json_type", "first_keys"],
        documents="count(*)",
        min_length="min(length)",
        max_length="max(length)",
        total_length="sum(length)",
    )


@job
def profile_json_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's top-level keys with their JSON types and document counts."""
    return count_top_level_types(read_responses(spark, data_dir))


@job
def profile_nested_shapes(
    spark: SparkSession, data_dir: str, shown_keys: int = MAX_DISPLAYED_KEYS
) -> DataFrame:
    """Profile each feed one level deep: array lengths and the first keys of nested objects."""
    return profile_containers(read_responses(spark, data_dir), shown_keys)
