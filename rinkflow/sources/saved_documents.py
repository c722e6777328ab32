"""Read and write folders of human-readable JSON files, with one response body per file."""

import json
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, substr

from rinkflow.folders import StorageFolder, ScratchStore
from rinkflow.sources.responses import decode

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# File name restrictions of common file systems.
IS_VALID_FILE_NAME = (
    r"octet_length(file_name) <= 255 AND file_name NOT RLIKE r'[\x00/]'"
)

# Spark's readers skip names that begin with a dot or an underscore, and Hadoop rejects colons.
_SKIPPED_FILES_GLOB = "{[._]*,*:*}json"

_JSON_TOKEN_PATTERN = re.compile(
    r'"(?:[^"\\]+|\\.)*+"|\{\s*\}|\[\s*\]|[^\s"{}\[\],:]+|\S'
)
_NON_ASCII_PATTERN = re.compile(r"[^\x00-\x7F]+")


def indented(body: str) -> str:
    """Pretty-print valid JSON as ASCII, preserving number formatting and key order."""
    parts, indent = [], "\n"
    for token in _JSON_TOKEN_PATTERN.findall(body):
        if token in ("{", "["):
            indent += "  "
            parts += token, indent
        elif token in ("}", "]"):
            indent = indent[:-2]
            parts += indent, token
        elif token in (",", ":"):
            parts += token, indent if token == "," else " "
        else:
            parts.append(token[0] + token[-1] if token[0] in "{[" else token)
    return (
        _NON_ASCII_PATTERN.sub(lambda match: json.dumps(match[0])[1:-1], "".join(parts))
        + "\n"
    )


def save_documents(
    files_df: DataFrame, folder: StorageFolder, render: Callable[[str], str] = str
) -> int:
    """Write each rendered `body` to its `file_name` and return the number of distinct files.

    Spark's writers do not support custom file names, so tasks write staging files and Spark commits
    a manifest of them. A second job moves them into place only once all are complete, so a failed
    write leaves existing files intact. Rows with the same file name must be exact duplicates.
    """
    connect = folder.for_tasks()
    staging_dir = f"_drafts-{uuid4().hex}"

    def stage_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, target_dir = connect()
        for batch in batches:
            paths = [
                f"{target_dir}/{staging_dir}/{uuid4().hex}" for _ in range(len(batch))
            ]
            for path, body in zip(paths, batch["body"]):
                with file_system.open_output_stream(path) as file:
                    file.write(render(body.as_py()).encode())
            yield batch.select(["file_name"]).append_column(
                "draft", pa.array(paths, pa.string())
            )

    def commit_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, target_dir = connect()
        for batch in batches:
            for row in batch.to_pylist():
                # A missing staging file was already moved by an earlier attempt of this task.
                if file_system.get_file_info(row["draft"]).is_file:
                    file_system.move(row["draft"], f"{target_dir}/{row['file_name']}")
            yield batch

    file_system, target_dir = connect()
    file_system.create_dir(f"{target_dir}/{staging_dir}")
    try:
        with ScratchStore(folder.spark, "drafts") as scratch:
            schema = "file_name string, draft string"
            staged_df = files_df.select("file_name", "body").mapInArrow(
                stage_files, schema
            )
            manifest_df = scratch.save(
                "drafts", staged_df.dropDuplicates(["file_name"])
            )
            return (
                _repartition_file_names(manifest_df)
                .mapInArrow(commit_files, schema)
                .count()
            )
    finally:
        file_system.delete_dir(f"{target_dir}/{staging_dir}")


def read_documents(folder: StorageFolder, fields: str = "") -> DataFrame:
    """Read a folder's `.json` files as rows of `file_name`, `body`, and either `doc` or `failure`.

    Spark's file source lists the files, assigns them to tasks by size, and reads them through
    Hadoop. Empty files are skipped. Files whose names Spark cannot handle are read through Arrow.
    """
    file_system, path = folder.locate()
    prefix = f"{file_system.makeQualified(path).toString()}/"
    reader = folder.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = (
        reader.load(
            re.sub(r"[][{}*?\\]", r"\\\g<0>", folder.path), pathGlobFilter="[!._]*.json"
        )
        .filter("NOT contains(_metadata.file_name, ':')")
        .select(substr("path", lit(len(prefix) + 1)).alias("file_name"), "content")
        .filter("NOT contains(file_name, '/')")
    )
    if skipped := [
        name
        for name in folder.files_like(_SKIPPED_FILES_GLOB)
        if name.endswith(".json")
    ]:
        files_df = files_df.union(_read_files_by_name(folder, skipped))
    responses_df = files_df.selectExpr(
        "file_name",
        "make_valid_utf8(string(content)) AS body",
        "200 AS http_status",
        "string(NULL) AS fetch_error",
    )
    return decode(responses_df, fields).select("file_name", "body", "doc", "failure")


def _read_files_by_name(folder: StorageFolder, names: list[str]) -> DataFrame:
    connect = folder.for_tasks()

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, source_dir = connect()
        for name in (name.as_py() for batch in batches for name in batch["file_name"]):
            with file_system.open_input_stream(f"{source_dir}/{name}") as file:
                if content := file.read():
                    yield pa.record_batch({"file_name": [name], "content": [content]})

    names_df = folder.spark.createDataFrame(pa.table({"file_name": names}))
    return _repartition_file_names(names_df).mapInArrow(
        read_files, "file_name string, content binary"
    )


def _repartition_file_names(names_df: DataFrame) -> DataFrame:
    """Repartition by file name to parallelise I/O. Rows are tiny, but each is a file system call."""
    num_partitions = int(names_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return names_df.repartition(num_partitions, "file_name")
