"""Versioned Parquet tables with atomic commits."""

import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from rinkflow.folders import StorageFolder
from rinkflow.operators.joins import join_aggregated
from rinkflow.specs import Field, Layout, to_ddl
from rinkflow.tables.ranges import IdRanges

# Number of salt values per partition, so that even a single partition can be written in parallel.
WRITE_PARALLELISM = 64


class _Snapshot(NamedTuple):
    schema: StructType
    folders: list[str]
    ranges: IdRanges


class VersionedTable:
    """A copy-on-write Parquet table.

    Each write goes to a new folder under `data/` and is committed by a numbered manifest under
    `versions/` that lists the table's folders. A job that fails before the commit leaves the table
    unchanged, and a job can read the table it is overwriting. Data is never deleted;
    `superseded_folders` lists what a retention job may remove. Only one writer is supported at a
    time: if two writes overlap, the later commit fails.
    """

    def __init__(self, folder: StorageFolder, layout: Layout = Layout()):
        self.spark = folder.spark
        self.layout = layout
        self._data = folder / "data"
        self._versions = folder / "versions"

    @property
    def version(self) -> int:
        """The current version number, or 0 if the table has never been written."""
        return self._versions.last_note_number()

    def read(
        self, version: int | None = None, partitions: Iterable | None = None
    ) -> DataFrame:
        """Read a version (default: current), optionally filtered to the given partitions."""
        version = self.version if version is None else version
        if not version:
            raise FileNotFoundError(
                f"There is no table version in {self._versions.path}"
            )
        schema, folders, _ = self._contents(version)
        df = self._scan(schema, folders)
        if partitions is not None and folders:
            df = df.filter(col(self.layout.partition_by).isin(list(partitions)))
        return df.selectExpr(*schema.names)

    def schema(self, version: int) -> StructType:
        """Return a version's schema. `EXISTS_DEFAULT` fills columns missing from older files."""
        return self._contents(version).schema

    def paths(self, version: int | None = None) -> list[str]:
        """Return the data paths of a version (default: current) for use by any Parquet reader."""
        folders = self._contents(self.version if version is None else version).folders
        return [(self._data / folder).path for folder in folders]

    def ranges(self) -> IdRanges:
        """Return the ID ranges that the table was created with."""
        return self._contents(self.version).ranges

    def partitions_of(self, df: DataFrame) -> list:
        """Collect the distinct partition values of `df`. Layouts keep their cardinality low."""
        return [
            row[0]
            for row in df.select(self._partition(self.ranges())).distinct().collect()
        ]

    def replace(
        self, df: DataFrame, after: int | None = None, ranges: IdRanges | None = None
    ) -> None:
        """Overwrite the table with `df`. `after` is the version that `df` was derived from.

        The table's `ranges` can only be set by a full overwrite.
        """
        version = self.version if after is None else after
        ranges = ranges or self.ranges()
        self._commit(version + 1, df.schema, self._write(df, ranges), ranges)

    def append(self, df: DataFrame) -> DataFrame:
        """Append `df` without rewriting existing data and return the new rows from storage."""
        version = self.version
        schema, existing, ranges = self._contents(version)
        written = self._write(df, ranges)
        self._commit(
            version + 1, _merge_schemas(schema, df.schema), existing + written, ranges
        )
        return self._scan(df.schema, written).selectExpr(*df.columns)

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable = (), after: int | None = None
    ) -> None:
        """Overwrite the partitions present in `df` and truncate any others in `partitions`."""
        version = self.version if after is None else after
        schema, existing, ranges = self._contents(version)
        written = self._write(df, ranges)
        truncated = {f"{self.layout.partition_by}={value}" for value in partitions}
        replaced = truncated | set(map(_partition_name, written))
        retained = [
            folder for folder in existing if _partition_name(folder) not in replaced
        ]
        self._commit(
            version + 1, _merge_schemas(schema, df.schema), retained + written, ranges
        )

    def replace_groups(self, group_keys: DataFrame, df: DataFrame) -> None:
        """Replace the rows matching the distinct `group_keys` with `df`, keeping all other rows.

        The key columns must determine the partition. Only affected partitions are rewritten.
        """
        version = self.version
        if not version:
            ranges = (
                IdRanges.fitted(self.layout, group_keys)
                if self.layout.ranges_of
                else None
            )
            self.replace(df, version, ranges)
            return
        partitions = self.partitions_of(group_keys)
        unmatched_df = join_aggregated(
            self.read(version, partitions), group_keys, group_keys.columns, "left_anti"
        )
        self.replace_partitions(df.unionByName(unmatched_df), partitions, version)

    def add_columns(self, fields: Iterable[Field]) -> list[str]:
        """Add any `fields` missing from the schema and return their names.

        This is a metadata-only change: Spark supplies the default for files without the column.
        """
        version = self.version
        schema, folders, ranges = self._contents(version)
        missing = [field for field in fields if field.name not in schema.names]
        if missing:
            merged_schema = _merge_schemas(schema, schema_with_defaults(missing))
            self._commit(version + 1, merged_schema, folders, ranges)
        return [field.name for field in missing]

    def superseded_folders(self, keep_versions: int = 1) -> list[str]:
        """List the data folders not referenced by the last `keep_versions` versions.

        Folders of in-progress writes are included, so call this only when no writer is active.
        """
        retained = range(1, self.version + 1)[-keep_versions:]
        referenced = {
            folder for version in retained for folder in self._contents(version).folders
        }
        all_folders = (
            folder
            for write_dir in self._data.names()
            for folder in self._folders_in(write_dir)
        )
        return [
            (self._data / folder).path
            for folder in all_folders
            if folder not in referenced
        ]

    def _partition(self, ranges: IdRanges) -> Column:
        if self.layout.ranges_of:
            return ranges.range_of_row()
        return expr(self.layout.derived_from or self.layout.partition_by)

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", self._data.path)
        return reader.parquet(*((self._data / folder).path for folder in folders))

    def _write(self, df: DataFrame, ranges: IdRanges) -> list[str]:
        write_dir = f"write=w{uuid4().hex}"
        partition_by = [self.layout.partition_by] if self.layout.partition_by else []
        output_df = df.withColumns(
            {name: self._partition(ranges) for name in partition_by}
        )
        writer = _repartition_and_sort(output_df, self.layout).write.partitionBy(
            partition_by
        )
        writer.options(**self.layout.write_options).parquet(
            (self._data / write_dir).path
        )
        return self._folders_in(write_dir)

    def _commit(
        self, version: int, schema: StructType, folders: list[str], ranges: IdRanges
    ) -> None:
        manifest = {
            "schema": schema.jsonValue(),
            "folders": folders,
            "ranges": ranges.starts,
        }
        self._versions.write_note(version, manifest)

    def _contents(self, version: int) -> _Snapshot:
        if not version:
            return _Snapshot(StructType(), [], IdRanges(self.layout.ranges_of))
        manifest = self._versions.read_note(version)
        if manifest is None:
            raise FileNotFoundError(
                f"There is no table version {version} in {self._versions.path}"
            )
        # Manifests from earlier releases record their ranges only in the folder names.
        starts = manifest.get("ranges") or re.findall(
            r"id_range=(-?\d+)", " ".join(manifest["folders"])
        )
        ranges = IdRanges(self.layout.ranges_of, map(int, starts))
        return _Snapshot(
            StructType.fromJson(manifest["schema"]), manifest["folders"], ranges
        )

    def _folders_in(self, write_dir: str) -> list[str]:
        if not self.layout.partition_by:
            return [write_dir]
        return [f"{write_dir}/{name}" for name in (self._data / write_dir).names()]


def schema_with_defaults(fields: Sequence[Field]) -> StructType:
    """Build a read schema that fills columns missing from a Parquet file with their defaults."""
    schema = StructType.fromDDL(to_ddl(fields))
    for field in fields:
        if field.default:
            schema[field.name].metadata = {"EXISTS_DEFAULT": field.default}
    return schema


def _repartition_and_sort(df: DataFrame, layout: Layout) -> DataFrame:
    """Repartition and sort `df` so that the output files match `layout`."""
    if not layout.partition_by:
        return df.sortWithinPartitions(*layout.sort_by) if layout.sort_by else df
    sort_cols = (layout.partition_by, *layout.sort_by)
    if layout.ranged:
        return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    # Adaptive query execution splits large shuffle partitions and coalesces small ones. ID ranges
    # are numerous and similar in size, so they need no salting.
    use_salt = layout.sort_by and not layout.ranges_of
    salt = f"pmod(hash({layout.sort_by[0]}), {WRITE_PARALLELISM})" if use_salt else "0"
    salted_df = df.selectExpr("*", f"{salt} AS _lane").hint(
        "rebalance", layout.partition_by, "_lane"
    )
    return salted_df.drop("_lane").sortWithinPartitions(*sort_cols)


def _partition_name(folder: str) -> str:
    return folder.partition("/")[2]


def _merge_schemas(schema: StructType, new_schema: StructType) -> StructType:
    """Append new columns to `schema`. Existing columns keep their defaults for older files."""
    return StructType(
        schema.fields
        + [field for field in new_schema if field.name not in schema.names]
    )
