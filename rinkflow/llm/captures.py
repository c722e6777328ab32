"""Build an index of all captures in a folder of WARC archives, sorted by URL key and timestamp.

The index is built with an external merge sort. Each archive is read by one task, which sorts its
captures into a run. Spark range-partitions the runs, and each task merges its slices with a loser
tree. Partitioning uses the full sort key, so a URL with many captures can span several tasks.
"""

import hashlib
import io
import math
import re
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from rinkflow.folders import StorageFolder, create_shared_folder
from rinkflow.llm.arrays import Batches, changes
from rinkflow.llm.corpus import StagingStore, corpus_job, read_corpus
from rinkflow.llm.numbering import add_row_numbers
from rinkflow.llm.warc import MANIFEST_NAME, WarcRecord, read_records, write_archives
from rinkflow.operators.joins import join_aggregated
from rinkflow.operators.reshape import aggregate

# Sort order of the index. The last two columns break ties to guarantee a total order.
INDEX_SORT_COLUMNS = ["url_key", "captured_at", "record_id", "archive", "offset"]
CAPTURES_PER_MERGE = 50_000
READ_TASK_BYTES = 128 << 20
BUFFER_BYTES = 4 << 20

_CAPTURE_SCHEMA = pa.schema(
    {
        "url_key": pa.string(),
        "captured_at": pa.timestamp("us"),
        "url": pa.string(),
        "page_id": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "response_id": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_URL_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?"
    r"(?P<host>[^/?#]*?)(?P<port>:\d+)?(?P<path>/[^?#]*)?(?P<query>\?[^#]*)?(?:#|$)"
)


def url_key(url: str) -> str:
    """Canonicalize a URL to a SURT-style key that sorts by domain: `org,example)/path?a=1&b=2`.

    Ignores case, scheme, user info, a leading `www`, default ports, trailing slashes, query
    parameter order and the fragment.
    """
    host, port, path, query = _URL_PATTERN.match(url.lower()).groups("")
    reversed_host = ",".join(
        reversed(re.sub(r"^www\d*\.", "", host).strip(".").split("."))
    )
    parameters = "&".join(sorted(filter(None, query[1:].split("&"))))
    port = "" if port in (":80", ":443") else port
    return f"{reversed_host}{port}){path.rstrip('/') or '/'}{'?' if parameters else ''}{parameters}"


def merge_sorted_runs(runs: Sequence[Iterable]) -> Iterator:
    """Merge sorted runs with a loser tree. The merge is stable: ties go to the earlier run.

    Each internal node stores the loser of its comparison. When the winning run advances, only the
    comparisons on its path to the root are repeated.
    """
    iterators = [iter(run) for run in runs]
    sentinel = object()

    def next_entry(run: int) -> tuple:
        item = next(iterators[run], sentinel)
        return item is sentinel, item, run

    if not iterators:
        return
    winners = [None] * len(iterators) + [
        next_entry(run) for run in range(len(iterators))
    ]
    losers = [None] * len(iterators)
    for node in range(len(iterators) - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    is_exhausted, item, run = winners[1]
    while not is_exhausted:
        yield item
        winner = next_entry(run)
        node = len(iterators) + run
        while node := node // 2:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
        is_exhausted, item, run = winner


def build_capture_index(
    folder: StorageFolder, merge_captures: int = CAPTURES_PER_MERGE
) -> DataFrame:
    """Return one row per response or revisit record in the folder, with its archive location.

    `index_position` is the zero-based row number ordered by `url_key`, `captured_at` (UTC) and
    record ID; `visit` is the row number within each URL key. A revisit inherits `payload_bytes` and
    `payload_digest` from the response it references, and `refers_to` is that response's page ID.
    All three are null if the response is not in the folder. Records are not deduplicated.
    """
    staging = StagingStore(folder.spark, "captures")
    runs_df, metrics = staging.save_and_measure(
        "runs", _read_sorted_runs(folder), captures="count(*)"
    )
    num_tasks = math.ceil(metrics["captures"] / merge_captures)
    slices_df = runs_df.repartitionByRange(
        _get_num_partitions(folder.spark, num_tasks), *INDEX_SORT_COLUMNS
    )
    slices_df = slices_df.sortWithinPartitions("archive", "run_position").drop(
        "run_position"
    )
    index_df, _ = add_row_numbers(
        slices_df.mapInArrow(_merge_slices, slices_df.schema), "index_position"
    )

    first_positions_df = aggregate(
        index_df, ["url_key"], first_position="min(index_position)"
    )
    responses_df = index_df.where("record_type = 'response'").selectExpr(
        "response_id", "page_id AS response_page", "payload_bytes", "payload_digest"
    )
    visits_df = join_aggregated(
        index_df.drop("payload_bytes", "payload_digest"),
        first_positions_df,
        ["url_key"],
    )
    return visits_df.join(responses_df.distinct(), "response_id", "left").selectExpr(
        "* EXCEPT (response_id, response_page, first_position)",
        "IF(record_type = 'revisit', response_page, NULL) AS refers_to",
        "index_position - first_position AS visit",
    )


def _get_num_partitions(spark: SparkSession, num_tasks: int) -> int:
    return max(num_tasks, spark.sparkContext.defaultParallelism)


def _read_sorted_runs(folder: StorageFolder) -> DataFrame:
    """Read each archive's captures as a run in index order, numbered by `run_position`."""
    connect = folder.for_tasks()

    def read_archives(batches: Batches) -> Batches:
        file_system, path = connect()
        for batch in batches:
            for name in batch["archive"].to_pylist():
                with file_system.open_input_file(f"{path}/{name}") as file:
                    captures = [
                        _parse_capture(name, record)
                        for record in read_records(
                            io.BufferedReader(file, BUFFER_BYTES)
                        )
                        if record.fields["warc-type"] in ("response", "revisit")
                    ]
                run = pa.RecordBatch.from_pylist(captures, _CAPTURE_SCHEMA)
                run = run.sort_by(
                    [(column, "ascending") for column in INDEX_SORT_COLUMNS]
                )
                yield run.append_column("run_position", np.arange(len(run)))

    manifest_df = folder.spark.read.parquet((folder / MANIFEST_NAME).path)
    (total_bytes,) = manifest_df.selectExpr("coalesce(sum(size), 0)").first()
    num_partitions = _get_num_partitions(
        folder.spark, math.ceil(total_bytes / READ_TASK_BYTES)
    )
    schema = from_arrow_schema(_CAPTURE_SCHEMA, prefer_timestamp_ntz=True).add(
        "run_position", "long"
    )
    return manifest_df.repartition(num_partitions).mapInArrow(read_archives, schema)


def _parse_capture(archive: str, record: WarcRecord) -> dict:
    fields = record.fields
    captured_at = datetime.fromisoformat(fields["warc-date"]).astimezone(UTC)
    return {
        "url_key": url_key(fields["warc-target-uri"]),
        "captured_at": captured_at.replace(tzinfo=None),
        "url": fields["warc-target-uri"],
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "response_id": fields.get("warc-refers-to", fields["warc-record-id"]),
        "payload_bytes": len(record.payload),
        "payload_digest": hashlib.sha256(record.payload).hexdigest(),
        "archive": archive,
        "offset": record.offset,
        "length": record.length,
    }


def _merge_slices(batches: Batches) -> Batches:
    """Merge one range partition, which arrives as consecutive sorted slices, one per run."""
    if batches := list(batches):
        captures = pa.concat_batches(batches)
        keys = list(
            zip(
                *(captures[name].to_pylist() for name in INDEX_SORT_COLUMNS),
                range(len(captures)),
            )
        )
        run_starts = np.flatnonzero(
            changes(captures["archive"].to_numpy(zero_copy_only=False))
        )
        runs = [keys[start:stop] for start, stop in pairwise([*run_starts, len(keys)])]
        yield captures.take([row for *_, row in merge_sorted_runs(runs)])


@corpus_job
def archive_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    time_column: str | None = None,
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return the capture index.

    Capture timestamps come from `time_column` and default to 1970. Only that column, `page_id`,
    `url` and `html` are read. An empty table produces an empty index.
    """
    folder = (
        StorageFolder(spark, output_dir)
        if output_dir
        else create_shared_folder(spark, "web-archives")
    )
    write_archives(read_corpus(spark, data_dir, "pages"), folder, time_column)
    payload_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    history_columns = ["url_key", "captured_at", "visit", "index_position"]
    return build_capture_index(folder).select(
        *payload_columns, *history_columns, "archive", "offset", "length"
    )
