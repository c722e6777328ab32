"""Schema drift detection and table schema inference for all feeds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rinkflow.functions.documents import json_object
from rinkflow.operators.json_paths import ROOT_PATH, profile_json_paths
from rinkflow.operators.reshape import aggregate, add_columns_without_pushdown
from rinkflow.session import RECOMMENDED_SETTINGS, job
from rinkflow.sources.inputs import read_responses
from rinkflow.sources.responses import IS_SUCCESSFUL, deduplicate_responses

# Limit the Arrow batch size: these jobs send full response bodies to Python workers, and each
# worker holds several copies of a batch in memory.
_SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
_json_profiling_job = partial(
    job, settings=RECOMMENDED_SETTINGS | _SMALL_BATCH_SETTINGS
)

# The narrowest SQL type that fits all of a field's observed value types (`kinds`).
_COLUMN_TYPE_EXPR = """CASE
    WHEN kinds = array('integer') THEN CASE
        WHEN bits <= 16 THEN 'SMALLINT' WHEN bits <= 32 THEN 'INT' WHEN bits <= 64 THEN 'BIGINT'
        ELSE 'STRING' END
    WHEN kinds IN (array('double'), array('double', 'integer')) THEN 'DOUBLE'
    WHEN kinds IN (array('boolean'), array('date'), array('timestamp')) THEN upper(kinds[0])
    WHEN arrays_overlap(kinds, array('object', 'array')) THEN 'VARIANT'
    ELSE 'STRING' END"""


def _get_distinct_json_objects(responses: DataFrame) -> DataFrame:
    deduplicated = deduplicate_responses(responses.filter(IS_SUCCESSFUL))
    flagged = add_columns_without_pushdown(
        deduplicated, is_object=f"{json_object('body')} IS NOT NULL"
    )
    return flagged.filter("is_object").select("feed", "fetched_at", "body")


def _snake_case(path_expr: str) -> str:
    underscored_expr = rf"regexp_replace({path_expr}, r'(?<=[a-z0-9])(?=[A-Z])|[^\p{{L}}\p{{N}}]+', '_')"
    return f"btrim(lower({underscored_expr}), '_')"


def compute_field_stats(responses: DataFrame) -> DataFrame:
    """Compute counts and first/last seen times of scalar fields by feed, path and JSON type."""
    scalars = profile_json_paths(_get_distinct_json_objects(responses)).filter(
        "kind NOT IN ('object', 'array')"
    )
    return aggregate(
        scalars.withColumnRenamed("kind", "json_type"),
        ["feed", "json_path", "json_type"],
        occurrences="sum(occurrences)",
        documents="count(*)",
        first_seen="min(fetched_at)",
        last_seen="max(fetched_at)",
    )


def infer_columns(responses: DataFrame) -> DataFrame:
    """Infer one column per scalar field, with one table per feed and one per nested array."""
    field_stats = aggregate(
        profile_json_paths(_get_distinct_json_objects(responses), narrow=True),
        ["feed", "json_path"],
        kinds="sort_array(collect_set(nullif(kind, 'null')))",
        occurrences="sum(occurrences)",
        filled="sum(IF(kind = 'null', 0, occurrences))",
        bits="max(bits)",
    ).selectExpr("*", r"regexp_extract(json_path, r'(?s)^.*\[\]', 0) AS table_path")

    is_table_root = f"json_path IN (table_path, '{ROOT_PATH}')"
    column_name_expr = _snake_case("substr(json_path, length(table_path) + 1)")
    columns = field_stats.selectExpr(
        "*",
        f"max(IF({is_table_root}, occurrences, NULL)) OVER (PARTITION BY feed, table_path) AS table_rows",
        f"coalesce(nullif({column_name_expr}, ''), 'value') AS name",
    ).filter(
        "filled = 0 OR array_size(array_except(kinds, array('object', 'array'))) > 0"
    )

    collision_suffix_expr = (
        "row_number() OVER (PARTITION BY feed, table_path, name ORDER BY json_path)"
    )
    return columns.selectExpr(
        "feed",
        "table_path",
        "table_rows",
        "json_path",
        f"concat_ws('_', name, nullif({collision_suffix_expr}, 1)) AS column_name",
        f"{_COLUMN_TYPE_EXPR} AS column_type",
        "filled = table_rows AS required",
    )


def generate_table_ddl(columns: DataFrame) -> DataFrame:
    """Return one row per inferred table, with its Spark SQL `CREATE TABLE` statement."""
    column_ddl_expr = (
        "concat('  `', column_name, '` ', column_type, IF(required, ' NOT NULL', ''))"
    )
    tables = aggregate(
        columns,
        ["feed", "table_path"],
        row_count="max(table_rows)",
        column_count="count(*)",
        definitions=rf"concat_ws(',\n', sort_array(collect_list({column_ddl_expr})))",
    )
    table_name_expr = _snake_case("feed || '.' || table_path")
    return tables.selectExpr(
        "feed",
        f"{table_name_expr} AS table_name",
        f"coalesce(nullif(table_path, ''), '{ROOT_PATH}') AS json_path",
        "row_count",
        "column_count",
        rf"format_string('CREATE TABLE `%s` (\n%s\n) USING parquet', {table_name_expr}, definitions) AS ddl",
    )


@_json_profiling_job
def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field of every feed with its types and when it was first and last seen.

    A field that disappears, appears late or has multiple types indicates schema drift that may
    break a load.
    """
    return compute_field_stats(read_responses(spark, data_dir))


@_json_profiling_job
def draft_table_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer draft table schemas for each feed from all of its valid responses.

    Nested objects are flattened into columns. A column gets the narrowest type that fits all
    observed values, and is `NOT NULL` if it was populated in every row.
    """
    return generate_table_ddl(infer_columns(read_responses(spark, data_dir)))
