"""Directory helpers for any file system accessible to the Spark session."""

from __future__ import annotations

import json
import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Callable
from typing import Any

from pyarrow import ArrowException
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Write options for rows that contain full documents. Small row groups limit reader memory usage
# and allow a highly compressed file to be split across tasks.
DOCUMENT_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": "256"}


class StorageFolder:
    """A directory of Parquet files and small JSON metadata files ("notes").

    Metadata files are written atomically and are immutable, so they can serve as commit markers.

    Python tasks that access individual files use Arrow, which does not inherit the session's
    credentials. If Arrow's defaults are insufficient, pass a `task_file_system` with the same root
    as the directory's own file system.
    """

    def __init__(
        self, spark: SparkSession, path: str, task_file_system: FileSystem | None = None
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._task_file_system = task_file_system

    def __truediv__(self, name: object) -> StorageFolder:
        return StorageFolder(self.spark, f"{self.path}/{name}", self._task_file_system)

    def exists(self) -> bool:
        file_system, path = self.locate()
        return file_system.exists(path)

    def create(self) -> None:
        file_system, path = self.locate()
        file_system.mkdirs(path)

    def address(self) -> tuple[str, str]:
        """Return the file system URI (`scheme://host`) and the directory's absolute path."""
        file_system, path = self.locate()
        uri = file_system.makeQualified(path).toUri()
        return f"{uri.getScheme()}://{uri.getAuthority() or ''}", uri.getPath()

    def for_tasks(self) -> Callable[[], tuple[FileSystem, str]]:
        """Return a factory that tasks call to get the directory's Arrow file system and path.

        Creates the directory if needed and resolves mount tables. Raises ValueError before any
        task runs if Arrow cannot access the directory.
        """
        self.create()
        hadoop_fs, hadoop_path = self.locate()
        root, path = StorageFolder(
            self.spark, hadoop_fs.resolvePath(hadoop_path).toString()
        ).address()
        # Arrow uses the s3:// scheme for Amazon S3, whereas Hadoop uses s3a://.
        root, custom_fs = root.replace("s3a://", "s3://") + "/", self._task_file_system

        def connect() -> tuple[FileSystem, str]:
            if custom_fs:
                return custom_fs, path.lstrip("/")
            file_system, prefix = FileSystem.from_uri(root)
            return file_system, prefix.rstrip("/") + path

        unreachable_error = ValueError(
            f"Tasks cannot reach {self.path}; give the folder a task_file_system"
        )
        try:
            file_system, arrow_path = connect()
            file_info = file_system.get_file_info(arrow_path)
        except (ArrowException, OSError) as error:
            raise unreachable_error from error
        if file_info.type != FileType.Directory:
            raise unreachable_error
        return connect

    def files_like(self, pattern: str) -> list[str]:
        """List file names matching a glob pattern, including hidden files. Not recursive."""
        file_system, path = self.locate()
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        statuses = file_system.listStatus(path, glob_filter)
        return [status.getPath().getName() for status in statuses if status.isFile()]

    def names(self) -> list[str]:
        """List the sorted names of direct children, excluding hidden and temporary entries."""
        file_system, path = self.locate()
        if not file_system.exists(path):
            return []
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def last_note_number(self) -> int:
        """Count metadata files 1, 2, 3, ... using binary search to avoid listing a long history."""

        def is_missing(number: int) -> bool:
            return not (self / f"{number}.json").exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def read_note(self, name: object) -> Any:
        """Return the parsed content of a metadata file, or None if it does not exist."""
        file_system, path = (self / f"{name}.json").locate()
        if not file_system.exists(path):
            return None
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_note(self, name: object, content: Any) -> None:
        """Write a new metadata file. Raises FileExistsError if another writer created it first."""
        file_system, temp_path = (self / f"_{uuid.uuid4().hex}.json").locate()
        _, path = (self / f"{name}.json").locate()
        stream = file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(f"{self.path}/{name}.json was written by another job")

    def note_once(self, name: object, content: Any) -> Any:
        """Write a metadata file if it does not exist, and return the stored content."""
        if (existing := self.read_note(name)) is not None:
            return existing
        self.write_note(name, content)
        return content

    def locate(self) -> tuple[Any, Any]:
        """Return the directory's Hadoop `FileSystem` and `Path`."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def create_shared_folder(spark: SparkSession, purpose: str) -> StorageFolder:
    """An unused folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting unset; it is given a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rinkflow-"))
        root = sc.getCheckpointDir()
    return StorageFolder(spark, root) / f"rinkflow-{purpose}-{uuid.uuid4().hex}"


class ScratchStore:
    """Materializes a job's intermediate results in a dedicated directory on shared storage.

    Materializing truncates lineage, protects against executor loss, and gives Spark accurate size
    statistics for choosing a join strategy.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.folder = create_shared_folder(spark, purpose)
        self._saved: dict[str, StorageFolder] = {}

    def __enter__(self) -> ScratchStore:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        """Delete the scratch directory. Saved results cannot be read after the `with` block."""
        file_system, path = self.folder.locate()
        file_system.delete(path, True)
        self._saved.clear()

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Write `rows` to Parquet and read them back, deleting any previous result for `name`."""
        target = self.folder / f"{name}-{uuid.uuid4().hex}"
        rows.write.parquet(target.path)
        if name in self._saved:
            self._discard(name)
        self._saved[name] = target
        return rows.sparkSession.read.schema(rows.schema).parquet(target.path)

    def save_and_measure(
        self, name: str, rows: DataFrame, **metrics: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like `save`, but also return aggregate metrics observed over all rows during the write."""
        observation = Observation()
        aggregates = (F.expr(f"{expr} AS {alias}") for alias, expr in metrics.items())
        return self.save(name, rows.observe(observation, *aggregates)), observation.get

    def keep_only(self, name: str) -> None:
        """Delete all saved results except `name`, which backs the job's output."""
        for other_name in set(self._saved) - {name}:
            self._discard(other_name)

    def _discard(self, name: str) -> None:
        file_system, path = self._saved.pop(name).locate()
        file_system.delete(path, True)
