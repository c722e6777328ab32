"""Reading and writing web pages as WARC 1.1 archives (ISO 28500) in Spark tasks.

Each record is a separate gzip member, which allows random access by offset and length. Duplicate
payloads are stored once; the other pages become revisit records that reference the original.
"""

import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, timestamp_add, unix_micros

from rinkflow.folders import StorageFolder
from rinkflow.llm.arrays import Batches, split_batches_by_bytes
from rinkflow.llm.corpus import StagingStore
from rinkflow.operators.reshape import aggregate

ARCHIVE_BYTES = 32 << 20
# Below this size, storing the payload takes less space than a revisit reference.
MIN_REVISIT_BYTES = 100
COMPRESSION_LEVEL = 4
MANIFEST_NAME = "manifest"
READ_BYTES = 1 << 14

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_WBITS = 31


def write_archives(
    pages_df: DataFrame,
    folder: StorageFolder,
    time_column: str | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a folder with no archives yet.

    Payloads of at least 100 bytes are deduplicated: the lowest `page_id` gets the response record
    and the rest get revisit records. Null ids sort last, ties go to the lowest record id, and
    duplicate rows produce duplicate records. Null html defaults to an empty payload, a null url to
    `about:blank`, and a missing `time_column` value to the Unix epoch. Other columns are ignored
    regardless of name, and empty input produces an empty manifest.

    Each file is renamed to its content-derived name only once complete. The folder's `manifest`
    table lists the files after all are written, so orphaned files from failed tasks are never read.
    """
    if (folder / MANIFEST_NAME).exists():
        raise FileExistsError(f"{folder.path} already holds archives")
    connect = folder.for_tasks()

    def write_partition(batches: Batches) -> Batches:
        file_system, path = connect()
        partition_id = TaskContext.get().partitionId()
        for file_index, content in enumerate(_build_archives(batches, archive_bytes)):
            name = f"{partition_id:06}-{file_index:04}-{hashlib.sha256(content).hexdigest()[:16]}.warc.gz"
            temp_path = f"{path}/_{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path) as file:
                file.write(content)
            file_system.move(temp_path, f"{path}/{name}")
            yield pa.record_batch({"archive": [name], "size": [len(content)]})

    folder.create()
    manifest_df = _prepare_records(pages_df, time_column).mapInArrow(
        write_partition, "archive string, size long"
    )
    manifest_df.write.parquet((folder / MANIFEST_NAME).path)


def _prepare_records(pages_df: DataFrame, time_column: str | None) -> DataFrame:
    """Build the rows to write. `original` is the referenced capture for revisits, otherwise null."""
    capture_time = col(time_column) if time_column else lit(None).cast("timestamp_ntz")
    if pages_df.select(capture_time).dtypes[0][1] == "timestamp":
        capture_time = timestamp_add(
            "MICROSECOND", unix_micros(capture_time), expr(_EPOCH)
        )
    captures_df = pages_df.select(
        expr("bigint(page_id) AS page_id"),
        expr("coalesce(string(url), 'about:blank') AS url"),
        coalesce(capture_time.cast("timestamp_ntz"), expr(_EPOCH)).alias("moment"),
        expr("binary(coalesce(html, '')) AS payload"),
    ).selectExpr(
        "* EXCEPT (moment)",
        "replace(string(moment), ' ', 'T') || 'Z' AS date",
        "sha2(payload, 256) AS digest",
    )
    captures_df = captures_df.selectExpr(
        "*", "md5(to_json(struct(page_id, url, date, digest))) AS id"
    )
    originals_df = aggregate(
        captures_df.filter(f"length(payload) >= {MIN_REVISIT_BYTES}"),
        ["digest"],
        copies="count(*)",
        original="min(struct(page_id IS NULL AS unnumbered, page_id, id, url, date))",
    )
    # Materialize for accurate size statistics, so Spark can choose a broadcast join over a shuffle.
    duplicates_df = StagingStore(pages_df.sparkSession, "archives").save(
        "shared", originals_df.filter("copies > 1")
    )
    return captures_df.join(duplicates_df.drop("copies"), "digest", "left").selectExpr(
        "* EXCEPT (original)", "IF(original.id != id, original, NULL) AS original"
    )


def _build_archives(batches: Batches, archive_bytes: int) -> Iterator[bytearray]:
    content = bytearray()
    for batch in split_batches_by_bytes(batches, "payload"):
        for capture in batch.to_pylist():
            content += zlib.compress(
                _format_record(capture), COMPRESSION_LEVEL, _GZIP_WBITS
            )
            if len(content) >= archive_bytes:
                yield content
                content = bytearray()
    if content:
        yield content


def _format_record(capture: dict) -> bytes:
    original = capture["original"]
    payload = capture["payload"]
    block = (
        _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
        + _DOUBLE_CRLF
        + (b"" if original else payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _format_record_id(capture),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _encode_target_uri(capture),
        "WARC-Payload-Digest": f"sha256:{capture['digest']}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _format_record_id(original),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original),
            "WARC-Refers-To-Date": original["date"],
        }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF
    )


def _format_record_id(capture: dict) -> str:
    return f"<{uuid.UUID(capture['id'], version=3).urn}>"


def _encode_target_uri(capture: dict) -> str:
    """Percent-encode whitespace, control characters and non-ASCII characters in the URL."""
    return quote(capture["url"], safe=string.punctuation)


@dataclass(frozen=True)
class WarcRecord:
    """A record's byte range in its archive, header fields keyed by lowercase name, and payload."""

    offset: int
    length: int
    fields: dict[str, str]
    payload: bytes


def read_records(archive: BinaryIO) -> Iterator[WarcRecord]:
    """Stream records from the archive's current position, holding one in memory at a time.

    Raises ValueError if the archive is truncated, and zlib.error if it is corrupt.
    """
    offset, buffer = archive.tell(), b""
    while buffer := buffer or archive.read(READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = [decompressor.decompress(buffer)]
        length = len(buffer)
        while not decompressor.eof:
            if not (buffer := archive.read(READ_BYTES)):
                raise ValueError(f"The archive ends inside the record at byte {offset}")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer)
        buffer = decompressor.unused_data
        length -= len(buffer)
        yield WarcRecord(offset, length, *_parse_record(b"".join(chunks)))
        offset += length


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = record.partition(_DOUBLE_CRLF)
    version, *lines = header.decode().split("\r\n")
    split_lines = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip() for name, _, value in split_lines}
    if (
        not version.startswith("WARC/")
        or body[int(fields["content-length"]) :] != _DOUBLE_CRLF
    ):
        raise ValueError("A gzip member does not hold exactly one WARC record")
    return fields, body[: -len(_DOUBLE_CRLF)].partition(_DOUBLE_CRLF)[2]
