"""Parquet tables with a primary key, maintained by upserts."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from rinkflow.folders import StorageFolder, ScratchStore
from rinkflow.operators.dedup import last_per_key, split_by_bloom_filter
from rinkflow.operators.merge import (
    to_merge_target,
    restore_original_rows,
    diff_rows,
    upsert,
)
from rinkflow.operators.reshape import union_all
from rinkflow.session import estimated_bytes, run_concurrently
from rinkflow.specs import TableSpec
from rinkflow.tables.journal import Journal
from rinkflow.tables.ranges import BYTES_PER_ROW, IdRanges
from rinkflow.tables.versioned import VersionedTable

# Single-column keys are grouped into blocks of this many ids for Bloom filtering.
IDS_PER_BLOCK = 64


class KeyedTable:
    """A versioned table that conforms to a `TableSpec`.

    Version 0 is the seed data in `initial_df`, or an empty table. Seed rows are not copied up
    front: the first upsert creates the table and writes them along with its own changes.
    `on_change` is called with the table after each new version.
    """

    def __init__(
        self,
        folder: StorageFolder,
        spec: TableSpec,
        initial_df: DataFrame | None = None,
        on_change: Callable[["KeyedTable"], None] = lambda table: None,
    ):
        self.spec = spec
        self.files = VersionedTable(folder, spec.layout)
        self.journal = Journal(folder / "journal", spec)
        self._footprints = folder / "footprints"
        self._initial = initial_df
        self._on_change = on_change
        range_column = spec.layout.ranges_of
        self._lead = range_column if range_column in spec.key else spec.key[0]
        block_size = IDS_PER_BLOCK if len(spec.key) == 1 else 1
        self._block = f"try_cast({self._lead} AS bigint) div {block_size}"

    @property
    def version(self) -> int:
        return self.files.version

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table's data and audit columns."""
        return self.with_lineage(version).selectExpr(*self.spec.columns)

    def with_lineage(self, version: int | None = None) -> DataFrame:
        """Read the table with lineage columns for the responses and versions that wrote each row."""
        version = self.version if version is None else version
        if version:
            return to_merge_target(self.files.read(version), self.spec)
        if self._initial is None:
            return to_merge_target(self.files.spark.range(1).limit(0), self.spec)
        return to_merge_target(self._initial, self.spec)

    def changes_since(self, version: int) -> DataFrame:
        """Return the rows that were inserted or had a data column updated after `version`."""
        return (
            self.with_lineage()
            .filter(f"changed_in > {version}")
            .selectExpr(*self.spec.columns)
        )

    def read_ranges_of(self, ids: DataFrame) -> DataFrame:
        """Read only the partitions that can contain the given values of the layout's id column."""
        return self._read_ranges(self.files.partitions_of(ids))

    def split_at(self, version: int) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the rows known to be unchanged since `version`, and the rest before and after.

        A row is unchanged if its partition was not rewritten, or if no later version changed its
        key block. The block filter is skipped when less than one range of rows was rewritten.
        """
        current_df = self.read()
        if version == self.version:
            return current_df, current_df.limit(0), current_df.limit(0)
        if not version:
            return current_df.limit(0), self.read(version), current_df
        changed_paths = set(self.files.paths(version)) ^ set(self.files.paths())
        changed_ranges = {int(path.rpartition("=")[2]) for path in changed_paths}
        unchanged_df = self._read_ranges(
            set(self.files.ranges().starts) - changed_ranges
        )
        before_df = self._read_ranges(changed_ranges, version)
        after_df = self._read_ranges(changed_ranges)
        block_tables = [
            self._footprint(previous + 1) for previous in range(version, self.version)
        ]
        is_small = (
            estimated_bytes(after_df) < self.spec.layout.range_rows * BYTES_PER_ROW
        )
        if is_small or not all(table.version for table in block_tables):
            return unchanged_df, before_df, after_df
        keys = union_all(table.read() for table in block_tables)
        (_, before_df), (unmatched_df, after_df) = self._sift(
            before_df, keys
        ), self._sift(after_df, keys)
        return unchanged_df.union(unmatched_df), before_df, after_df

    def create_if_absent(self, ranges: IdRanges | None = None) -> None:
        """Write the seed rows, or an empty table with the schema, if the table does not exist.

        If `ranges` is omitted, the partition boundaries are fitted to the first rows written.
        """
        if not self.version:
            df = self.with_lineage()
            self.files.replace(df, 0, ranges or IdRanges.fitted(self.spec.layout, df))
            self._on_change(self)

    def upsert(self, changes: DataFrame) -> None:
        """Upsert `changes` without journaling for rollback, rewriting only the affected partitions.

        The changes are read several times, so cache or write them first if they are expensive.
        """
        version = self.version
        if not self.files.paths(version) and len(self.files.ranges().starts) == 1:
            target_df = self.with_lineage(version)
            merged_df = self._merged(target_df, changes, version + 1)
            self.files.replace(
                merged_df,
                version,
                IdRanges.fitted(self.spec.layout, target_df, changes),
            )
        elif affected_partitions := self.files.partitions_of(
            self._with_old_places(changes)
        ):
            target_df = to_merge_target(
                self.files.read(version, affected_partitions), self.spec
            )
            merged_df = self._merged(target_df, changes, version + 1)
            self.files.replace_partitions(merged_df, affected_partitions, version)
        self._on_change(self)

    def load(
        self, feed: str, changes: DataFrame, withdrawn: DataFrame | None = None
    ) -> None:
        """Journal and upsert a feed's changes so that they can be rolled back by `response_id`.

        Earlier writes from the `withdrawn` responses are rolled back in the same new version.
        """
        retracted_df = None
        if withdrawn is not None and self.journal.files.version:
            retracted_df = self.journal.written_by(feed).join(
                withdrawn, "response_id", "semi"
            )
        if retracted_df is None or retracted_df.isEmpty():
            self.upsert(self.journal.record(feed, changes))
        else:
            journaled_df = self.journal.record(feed, changes, withdrawn)
            self._recompute(retracted_df.select(*self.spec.key), journaled_df)
        self.journal.mark_merged()

    def compact(self) -> None:
        """Rewrite the table with rebalanced range partitions and compact its journal."""
        version = self.version
        df = self.with_lineage(version)
        self.files.replace(df, version, IdRanges.fitted(self.spec.layout, df))
        self._on_change(self)
        self.journal.compact()

    def _read_ranges(
        self, starts: Iterable[int], version: int | None = None
    ) -> DataFrame:
        return to_merge_target(self.files.read(version, starts), self.spec).selectExpr(
            *self.spec.columns
        )

    def _sift(self, df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into definite non-matches and possible matches for `keys`, without a shuffle.

        The Bloom filter holds key blocks, such as a game's plays, so it stays sparse with many keys.
        """
        return split_by_bloom_filter(df, keys, [self._block])

    def _join_keys(self, df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        # Force a sort-merge join: keys compress so well that Spark would broadcast millions of them.
        join_key = list(self.spec.key)
        return df.join(keys.select(join_key).hint("merge"), join_key, how)

    def _with_keys(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        _, candidates_df = self._sift(df, keys)
        return self._join_keys(candidates_df, keys, "semi")

    def _without_keys(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        unmatched_df, candidates_df = self._sift(df, keys)
        return unmatched_df.unionByName(self._join_keys(candidates_df, keys, "anti"))

    def _merged(
        self, target_df: DataFrame, changes: DataFrame, version: int
    ) -> DataFrame:
        """Return the upsert result, joining only the target rows that pass the Bloom filter."""
        unmatched_df, candidates_df = self._sift(target_df, changes)
        return upsert(candidates_df, changes, self.spec, version).unionByName(
            unmatched_df
        )

    def _footprint(self, version: int) -> VersionedTable:
        """Return the table with one id per key block changed in `version`. It may not exist."""
        return VersionedTable(self._footprints / version)

    def _leave_footprint(self, version: int, keys: DataFrame) -> None:
        blocks = keys.selectExpr(self._lead, f"{self._block} AS block")
        self._footprint(version).replace(blocks.dropDuplicates(["block"]).drop("block"))

    def _recompute(self, keys: DataFrame, journaled_df: DataFrame) -> None:
        """Rebuild the rows for `keys` by replaying their unretracted changes onto their seed rows.

        New changes to other keys in `journaled_df` need no replay and are upserted in the same
        version. Only their partitions, and those where a rebuilt row differs, are rewritten.
        """
        self.create_if_absent()
        spec = self.spec
        version = self.version
        key = list(self.spec.key)
        range_column = spec.layout.ranges_of
        lead_column = self._lead
        with ScratchStore(self.files.spark, "recomputed") as scratch:
            keys, bounds = scratch.save_and_measure(
                "keys",
                keys.distinct(),
                low=f"min({lead_column})",
                high=f"max({lead_column})",
            )

            def save_matching_rows(name: str, df: DataFrame) -> DataFrame:
                in_range_df = df.filter(
                    col(lead_column).between(bounds["low"], bounds["high"])
                )
                return scratch.save(name, self._with_keys(in_range_df, keys))

            upserts_df = self._without_keys(journaled_df, keys)

            def get_upsert_partitions() -> list[int]:
                if upserts_df.isEmpty():
                    return []
                return self.files.partitions_of(self._with_old_places(upserts_df))

            target_df, history_df, upsert_partitions = run_concurrently(
                self.files.spark,
                partial(save_matching_rows, "stored", self.with_lineage(version)),
                partial(save_matching_rows, "history", self.journal.changes()),
                get_upsert_partitions,
            )
            seed_df = restore_original_rows(target_df, spec)
            active_df = last_per_key(
                history_df.filter("stands"), key + spec.write_columns, ["entry"]
            )
            diff_df = diff_rows(
                target_df, upsert(seed_df, active_df, spec), spec, version + 1
            )
            ids_expr = f"array_compact(array(old.{range_column}, new.{range_column})) AS places"
            changed_df, _ = run_concurrently(
                self.files.spark,
                partial(
                    scratch.save, "changed", diff_df.selectExpr(*key, "new", ids_expr)
                ),
                partial(self._check_known, target_df, seed_df, history_df),
            )
            ids = changed_df.selectExpr(f"explode(places) AS {range_column}")
            if partitions := {*self.files.partitions_of(ids), *upsert_partitions}:
                retained_df = self._without_keys(
                    to_merge_target(self.files.read(version, partitions), spec),
                    changed_df,
                )
                if upsert_partitions:
                    retained_df = self._merged(retained_df, upserts_df, version + 1)
                rebuilt_df = changed_df.filter("new IS NOT NULL").select("new.*")
                self.files.replace_partitions(
                    rebuilt_df.unionByName(retained_df), partitions, version
                )
                self._leave_footprint(
                    version + 1, changed_df[key].union(journaled_df[key])
                )
        self._on_change(self)

    def _check_known(
        self, target_df: DataFrame, seed_df: DataFrame, history_df: DataFrame
    ) -> None:
        """Raise if a row's last write is missing from the journal, as a replay would lose it."""
        write_key = [*self.spec.key, "last_write"]
        journaled_df = history_df.withColumn(
            "last_write", struct(*self.spec.write_columns)
        )
        missing_df = target_df.select(write_key).subtract(
            journaled_df.select(write_key).union(seed_df.select(write_key))
        )
        if row := missing_df.first():
            raise ValueError(
                f"The journal of {self.spec.name} does not hold the write of {row}"
            )

    def _with_old_places(self, changes: DataFrame) -> DataFrame:
        """Return the changed rows' new and previous values of the range-partitioning column.

        They can differ only if the column is not in the key, as when a shift moves to another game.
        In that case two columns are scanned, in the row groups that can contain the changed keys.
        """
        range_column = self.spec.layout.ranges_of
        key = list(self.spec.key)
        if range_column in key:
            return changes
        min_key, max_key = changes.selectExpr(
            f"min({key[0]})", f"max({key[0]})"
        ).first()
        in_range_df = self.files.read().filter(col(key[0]).between(min_key, max_key))
        return (
            self._with_keys(in_range_df, changes)
            .select(range_column)
            .union(changes.select(range_column))
        )
