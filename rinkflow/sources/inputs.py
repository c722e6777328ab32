"""Readers for the input folder, which has one Parquet file or folder, `<name>.parquet`, per table.

The folder can also be the output folder of other jobs. A core table that they write there takes
precedence over its input file, and responses that they land there are unioned with the input files.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rinkflow.folders import StorageFolder
from rinkflow.operators.reshape import aggregate, filter_by_values, union_all
from rinkflow.sources.feeds import FEEDS
from rinkflow.sources.responses import deduplicate_responses
from rinkflow.specs import CORE_TABLES, Field, to_ddl
from rinkflow.tables.keyed import KeyedTable
from rinkflow.tables.retractions import RetractionLog

# Fields common to all landed responses, regardless of feed.
ENVELOPE_FIELDS = (
    Field("response_id", "bigint"),
    Field("feed", "string"),
    Field("request_path", "string"),
    Field("request_label", "string"),
    Field("request_rank", "int"),
    Field("fetched_at", "timestamp_ntz"),
    Field("http_status", "int"),
    Field("fetch_error", "string"),
    Field("body", "string"),
)

# The response tables and their request keys. The keys are stored with the body because they
# identify the team, game or player that a row belongs to, and some bodies omit them.
REQUEST_KEYS = {
    "raw_schedules": (Field("team", "string"), Field("season", "int")),
    "raw_rosters": (Field("team", "string"),),
    "raw_plays": (Field("game_id", "bigint"),),
    "raw_shifts": (Field("game_id", "bigint"),),
    "raw_boxscores": (Field("game_id", "bigint"),),
    "raw_tracking": (Field("player_id", "bigint"),),
    "raw_daily": (Field("league_id", "bigint"), Field("request_date", "date")),
}
RESPONSE_TABLES = tuple(REQUEST_KEYS)

SCHEMAS = {
    "clubs": "team_id bigint, team string, request_rank int, club_name string, league_id bigint",
    **{spec.name: spec.schema for spec in CORE_TABLES},
    **{name: to_ddl(ENVELOPE_FIELDS + keys) for name, keys in REQUEST_KEYS.items()},
}

LANDING_DIR = "landing"
RETRACTED_DIR = "retracted"

# Maximum size of the landed files per micro-batch. The uncompressed JSON is about 15 times that.
MAX_BATCH_BYTES = 8 << 30

MAX_COLLECTED_DUPLICATES = 10_000

Reader = Callable[[SparkSession, str, str], DataFrame]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table's Parquet file or folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_files(spark: SparkSession, path: str, name: str) -> DataFrame | None:
    """Read Parquet with the table's declared schema, or return None if `path` does not exist."""
    return (
        spark.read.schema(SCHEMAS[name]).parquet(path)
        if StorageFolder(spark, path).exists()
        else None
    )


def _read_response_files(
    spark: SparkSession, data_dir: str, name: str
) -> list[DataFrame]:
    """Read a response table's input files and landed files, skipping missing paths."""
    paths = table_path(data_dir, name), f"{data_dir}/{LANDING_DIR}/source_table={name}"
    dfs = (read_files(spark, path, name) for path in paths)
    return [df for df in dfs if df is not None]


def find_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """Read the current state of an input table, or return None if it does not exist."""
    if name in RESPONSE_TABLES:
        dfs = _read_response_files(spark, data_dir, name)
        return union_all(dfs).drop("run") if dfs else None
    keyed_table = _find_keyed_table(StorageFolder(spark, data_dir), name)
    return (
        keyed_table.read()
        if keyed_table
        else read_files(spark, table_path(data_dir, name), name)
    )


def _find_keyed_table(folder: StorageFolder, name: str) -> KeyedTable | None:
    tables = (
        KeyedTable(folder / name, spec) for spec in CORE_TABLES if spec.name == name
    )
    return next((table for table in tables if table.version), None)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the current state of an input table, raising if it does not exist."""
    table = find_table(spark, data_dir, name)
    if table is None:
        raise FileNotFoundError(f"There is no {name} table in {data_dir}")
    return table


def read_deduplicated(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a response table and drop duplicate deliveries.

    Duplicates are detected from the ids alone. If there are few, one scan filters them out by file
    and row index without shuffling any bodies. Otherwise, `deduplicate_responses` drops them.
    """
    if dfs := _read_response_files(spark, data_dir, name):
        row_id_expr = "xxhash64(_metadata.file_path, _metadata.row_index) AS place"
        with_row_ids = union_all(df.selectExpr("*", row_id_expr) for df in dfs)
        counts = aggregate(
            with_row_ids, ["response_id"], kept="min(place)", copies="count(*)"
        )
        duplicates = (
            counts.filter("copies > 1").sort("kept").take(MAX_COLLECTED_DUPLICATES + 1)
        )
        if len(duplicates) <= MAX_COLLECTED_DUPLICATES:
            ids, retained_row_ids = (
                ", ".join(f"{row[i]}L" for row in duplicates) for i in (0, 1)
            )
            predicate = (
                f"response_id NOT IN ({ids}) OR place IN ({retained_row_ids})"
                if duplicates
                else "true"
            )
            return with_row_ids.filter(predicate).drop("place", "run")
    return deduplicate_responses(read_table(spark, data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_games(
    spark: SparkSession,
    data_dir: str,
    name: str,
    game_ids: DataFrame | Sequence[int] | None,
) -> DataFrame:
    """Read `games`, `plays` or `shifts` filtered to `game_ids`, or unfiltered if it is None.

    For a keyed table written by the load jobs, only the key ranges with these games are scanned.
    """
    if game_ids is None:
        return read_table(spark, data_dir, name)
    is_dataframe = isinstance(game_ids, DataFrame)
    if keyed_table := _find_keyed_table(StorageFolder(spark, data_dir), name):
        keys = (
            game_ids
            if is_dataframe
            else create_keys_df(spark, "game_id", "bigint", game_ids)
        )
        df = keyed_table.read_ranges_of(keys)
    else:
        df = read_table(spark, data_dir, name)
    return (
        df.join(game_ids, "game_id", "semi")
        if is_dataframe
        else filter_by_values(df, game_id=game_ids)
    )


def create_keys_df(
    spark: SparkSession, column: str, data_type: str, values: Sequence
) -> DataFrame:
    """Create a single-column DataFrame from the given key values."""
    keys = lit(list(values)).cast(f"array<{data_type}>")
    return spark.tvf.explode(keys).toDF(column)


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read one feed's responses, with their request keys and a `source_table` column."""
    return filter_by_feed(read_table(spark, data_dir, FEEDS[feed].table), feed)


def read_unretracted(
    spark: SparkSession, data_dir: str, name: str, output_dir: str | None = None
) -> DataFrame:
    """Read a response table, excluding rows retracted in `output_dir` (default: `data_dir`)."""
    responses = read_table(spark, data_dir, name)
    retractions_dir = StorageFolder(spark, output_dir or data_dir) / RETRACTED_DIR
    for feed in retractions_dir.names():
        if FEEDS[feed].table == name:
            responses = RetractionLog(retractions_dir / feed).without(responses)
    return responses


def read_unretracted_feed(
    spark: SparkSession, data_dir: str, feed: str, output_dir: str | None = None
) -> DataFrame:
    """Read one feed's responses like `read_feed`, excluding retracted ones."""
    return filter_by_feed(
        read_unretracted(spark, data_dir, FEEDS[feed].table, output_dir), feed
    )


def filter_by_feed(responses: DataFrame, feed: str) -> DataFrame:
    """Filter a response table to one feed and add the table name as `source_table`."""
    table = FEEDS[feed].table
    responses = responses.selectExpr(f"'{table}' AS source_table", "*")
    is_shared = sum(other.table == table for other in FEEDS.values()) > 1
    return responses.filter(f"feed = '{feed}'") if is_shared else responses


def stream_table(
    spark: SparkSession, data_dir: str, name: str, portion_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Read an input table as a file stream with its declared schema.

    Each micro-batch reads files totalling up to `portion_bytes`, or a single larger file.
    """
    # By default, the file source skips files over a week older than the newest one it has seen.
    reader = spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=portion_bytes
    )
    source_glob = f"{{{name}.parquet,{LANDING_DIR}/source_table={name}/run=*}}"
    return reader.schema(SCHEMAS[name]).parquet(
        (StorageFolder(spark, data_dir) / source_glob).path
    )


def read_responses(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[str] = RESPONSE_TABLES,
    reader: Reader = read_table,
) -> DataFrame:
    """Union the envelope columns of response tables, adding each table's name as `source_table`."""
    envelope_columns = [field.name for field in ENVELOPE_FIELDS]
    dfs = (
        reader(spark, data_dir, name).selectExpr(
            f"'{name}' AS source_table", *envelope_columns
        )
        for name in tables
    )
    return union_all(dfs)
