"""Archive valid responses, quarantine failed ones, and export response bodies as JSON files."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rinkflow.folders import StorageFolder, ScratchStore
from rinkflow.operators.dedup import last_per_key, split_by_bloom_filter
from rinkflow.operators.joins import join_aggregated
from rinkflow.operators.reshape import aggregate, explode_variants, unnest
from rinkflow.plans.ingest.players import ROSTER_GROUPS, roster_fields
from rinkflow.session import cached, job
from rinkflow.sources.inputs import read_deduplicated, read_responses
from rinkflow.sources.responses import IS_SUCCESSFUL, FETCH_ORDER, decode
from rinkflow.sources.saved_documents import (
    IS_VALID_FILE_NAME,
    indented,
    read_documents,
    save_documents,
)
from rinkflow.warehouse import Warehouse

RESPONSE_KEY = ("source_table", "response_id")

_IS_JSON = "doc IS NOT NULL OR failure = 'not_object'"

BIOGRAPHY_SCHEMA = roster_fields(
    """id bigint, lastName struct<default string>, heightInCentimeters bigint,
    weightInKilograms bigint, birthCity struct<default string>, birthCountry string"""
)


def build_archive_entries(responses: DataFrame) -> DataFrame:
    """Return successful responses with any valid JSON body, named after their request labels."""
    decoded = decode(responses.filter(IS_SUCCESSFUL))
    return decoded.filter(_IS_JSON).selectExpr(
        "source_table",
        "translate(lower(request_label), ' /:', '__') || '.json' AS archive_name",
        "feed",
        *FETCH_ORDER,
        "sha2(body, 256) AS body_sha256",
        "body",
    )


def build_archive_index(archive: DataFrame) -> DataFrame:
    """Return the latest response and version count per archive name, without reading `body`."""
    latest_expr = f"max(struct({', '.join(FETCH_ORDER)}, feed, body_sha256))"
    latest_by_name = aggregate(
        archive,
        ["source_table", "archive_name"],
        latest=latest_expr,
        versions="count(*)",
    )
    return latest_by_name.selectExpr(
        "source_table",
        "archive_name",
        "latest.feed",
        "latest.response_id",
        "latest.fetched_at",
        "versions",
        "latest.body_sha256",
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Label each response with its `failure`, if any, keeping the raw body only for failures."""
    return decode(responses).selectExpr(
        *RESPONSE_KEY,
        "feed",
        "request_path",
        "fetched_at",
        "http_status",
        "failure",
        "fetch_error",
        "IF(doc IS NULL, body, NULL) AS body",
    )


def get_failed_responses(classified: DataFrame) -> DataFrame:
    """Return failed responses with a `recovered` flag.

    The flag is true if the same request succeeded in the same run or a later one.
    """
    request_key = ["source_table", "request_path"]
    valid_responses = classified.filter("failure IS NULL")
    latest_successes = aggregate(
        valid_responses, request_key, succeeded_at="max(fetched_at)"
    )
    failures = classified.filter("failure IS NOT NULL").dropDuplicates(
        list(RESPONSE_KEY)
    )
    return join_aggregated(failures, latest_successes, request_key, "left").selectExpr(
        *classified.columns, "coalesce(succeeded_at >= fetched_at, false) AS recovered"
    )


def extract_biographies(documents: DataFrame) -> DataFrame:
    """Return one row per player in each saved roster, without cleaning or deduplication."""
    groups = (
        {"roster_group": f"'{group}'", "players": f"doc.{group}"}
        for group in ROSTER_GROUPS
    )
    return unnest(
        explode_variants(documents, *groups), "players", "player", "group_index"
    ).selectExpr(
        "try_cast(substring_index(file_name, '.', 1) AS bigint) AS response_id",
        "roster_group",
        "group_index",
        "player.id AS player_id",
        "player.lastName.default AS last_name",
        "player.heightInCentimeters AS height_cm",
        "player.weightInKilograms AS weight_kg",
        "player.birthCity.default AS birth_city",
        "player.birthCountry AS birth_country",
    )


@job
def archive_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append raw JSON responses to an archive partitioned by feed, and return its index.

    The index lists the latest response per archive name. Failed responses are never archived, so
    they cannot supersede valid ones. Responses already in the archive are skipped.
    """
    archive = Warehouse(spark, output_dir).ledger(
        "archive", RESPONSE_KEY, partition_by=["feed"]
    )
    new_responses = archive.unseen(read_responses(spark, data_dir))
    return build_archive_index(archive.append(build_archive_entries(new_responses)))


@job
def quarantine_failed_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the failed responses of all feeds, with bodies and reasons, to a quarantine table.

    Rows where `recovered` is false identify the requests to retry.
    """
    with cached(classify_responses(read_responses(spark, data_dir))) as classified:
        quarantine = Warehouse(spark, output_dir).publish(
            "quarantine", get_failed_responses(classified)
        )
    return quarantine.drop("fetch_error", "body")


@job
def read_saved_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export roster responses as JSON files, then read them back to extract player biographies.

    Files that are not a single JSON object are recorded under `rejects/saved_rosters`.
    """
    warehouse = Warehouse(spark, output_dir)
    folder = warehouse.folder / "saved_rosters" / uuid4().hex
    rosters = read_deduplicated(spark, data_dir, "raw_rosters").filter("body != ''")
    save_documents(
        rosters.selectExpr("response_id || '.json' AS file_name", "body"), folder
    )
    with cached(read_documents(folder, BIOGRAPHY_SCHEMA)) as documents:
        invalid_docs = documents.filter("doc IS NULL").select(
            "file_name", "failure", "body"
        )
        warehouse.ledger("rejects/saved_rosters", ["file_name"]).add(invalid_docs)
        return warehouse.publish("player_biographies", extract_biographies(documents))


@job
def save_feed_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the latest JSON response per request label as a pretty-printed file, and list the files.

    Files are written to `documents/`, overwriting older copies. A response whose label does not
    produce a valid file name is recorded under `rejects/documents` instead.
    """
    warehouse = Warehouse(spark, output_dir)
    responses = read_responses(spark, data_dir)
    entries = build_archive_entries(responses).selectExpr(
        "*", "archive_name AS file_name"
    )
    latest_entries = last_per_key(
        entries, ["file_name"], [*FETCH_ORDER, "source_table"]
    )

    def join_bodies(keys: DataFrame) -> DataFrame:
        _, candidates = split_by_bloom_filter(
            responses.select(*RESPONSE_KEY, "body"), keys, RESPONSE_KEY
        )
        return candidates.join(keys, list(RESPONSE_KEY)).select(*keys.columns, "body")

    with ScratchStore(spark, "documents") as scratch:
        latest_keys = scratch.save(
            "winners", latest_entries.select(*RESPONSE_KEY, "file_name")
        )
        files = join_bodies(latest_keys.filter(IS_VALID_FILE_NAME))
        save_documents(files, warehouse.folder / "documents", indented)
        invalid_name_docs = join_bodies(
            latest_keys.filter(f"NOT ({IS_VALID_FILE_NAME})")
        )
        warehouse.ledger("rejects/documents", RESPONSE_KEY).add(invalid_name_docs)
    return list_saved_documents(spark, (warehouse.folder / "documents").path)


@job
def list_saved_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each JSON file in a folder with its root type, top-level keys and line count.

    The type is null for a file that is not valid JSON.
    """
    root_type_expr = r"""CASE regexp_substr(body, r'\S')
        WHEN '{' THEN 'object' WHEN '[' THEN 'array' WHEN '"' THEN 'string' WHEN 'n' THEN 'null'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END"""
    return read_documents(StorageFolder(spark, data_dir)).selectExpr(
        "file_name",
        f"IF({_IS_JSON}, {root_type_expr}, NULL) AS json_type",
        "IF(doc IS NULL, NULL, array_join(json_object_keys(body), ',')) AS top_keys",
        r"bigint(regexp_count(body, r'[^\r\n]+')) AS line_count",
    )
