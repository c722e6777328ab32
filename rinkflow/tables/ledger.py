"""Append-only Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rinkflow.folders import DOCUMENT_ROW_GROUP_OPTIONS, StorageFolder
from rinkflow.operators.dedup import deduplicate_by_key, split_by_bloom_filter
from rinkflow.operators.reshape import aggregate


class Ledger:
    """An append-only Parquet table that is deduplicated by key."""

    def __init__(
        self,
        folder: StorageFolder,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        self.folder = folder
        self.key = list(key)
        self.partition_by = list(partition_by)

    def add(self, df: DataFrame) -> DataFrame:
        """Append rows with new keys and return the full ledger. Shuffles all input rows."""
        return self.append(self._new_rows(df))

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return one row per new key. Optimized for large rows whose keys are cheap to read.

        Keys are compared first, so only rows that are possible duplicates are shuffled.
        """
        if not self.folder.exists():
            return deduplicate_by_key(df, self.key)
        incoming_keys = df.selectExpr(*self.key, "false AS is_held")
        all_keys = incoming_keys.union(self._held_keys(df).selectExpr("*", "true"))
        key_stats = aggregate(
            all_keys, self.key, copies="count(*)", is_held="max(is_held)"
        )
        _, candidates = split_by_bloom_filter(
            df, key_stats.filter("NOT is_held"), self.key
        )
        new_df, possible_duplicates = split_by_bloom_filter(
            candidates, key_stats.filter("copies > 1"), self.key
        )
        return new_df.unionByName(self._new_rows(possible_duplicates))

    def append(self, new_df: DataFrame) -> DataFrame:
        """Append rows and return the full ledger. The caller must ensure keys are new and unique."""
        writer = new_df.write.options(**DOCUMENT_ROW_GROUP_OPTIONS).partitionBy(
            *self.partition_by
        )
        writer.mode("append").parquet(self.folder.path)
        return self.read_like(new_df)

    def read(self) -> DataFrame:
        return self.folder.spark.read.parquet(self.folder.path)

    def read_like(self, df: DataFrame) -> DataFrame:
        """Read the ledger with the schema of `df`. Return no rows if it does not exist yet."""
        if not self.folder.exists():
            return df.limit(0)
        return self.folder.spark.read.schema(df.schema).parquet(self.folder.path)[
            df.columns
        ]

    def without_held(self, df: DataFrame) -> DataFrame:
        """Filter out rows whose key already exists in the ledger."""
        if not self.folder.exists():
            return df
        existing = self._held_keys(df)
        return df.join(
            existing, [df[name].eqNullSafe(existing[name]) for name in self.key], "anti"
        )

    def _new_rows(self, df: DataFrame) -> DataFrame:
        return self.without_held(df.dropDuplicates(self.key))

    def _held_keys(self, df: DataFrame) -> DataFrame:
        return self.read_like(df.select(self.key))
