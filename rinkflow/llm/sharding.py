"""Deterministic shuffling into shards, using a Feistel permutation of global row numbers.

A row's shuffled position is computed from its row number and the seed, and the inverse gives the
row at any position. The permutation is never stored, and a loader can resume at any shard and slot.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, spark_partition_id, struct

from rinkflow.llm.corpus import (
    DOC_KEY_COLUMNS,
    StagingStore,
    corpus_job,
    keyed,
    read_corpus,
)
from rinkflow.llm.numbering import add_row_numbers
from rinkflow.llm.words import mix64, generate_odd_multipliers

FEISTEL_ROUNDS = 8


class FeistelPermutation:
    """A pseudo-random permutation of 0, ..., size - 1.

    The network permutes all integers of the smallest even bit width that covers the range. Cycle
    walking re-encrypts out-of-range results, which takes fewer than four iterations on average.
    """

    def __init__(self, size: int, seed: int = 0):
        self.size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._round_keys = generate_odd_multipliers(FEISTEL_ROUNDS, seed)

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to positions. Position p is slot `p // shards` of shard `p % shards`."""
        return self._walk(row_numbers, self._round_keys)

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers."""
        return self._walk(positions, self._round_keys[::-1])

    def _walk(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only the numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._encrypt(values[pending], keys)
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _encrypt(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        mask = (1 << self._half_bits) - 1
        left = values >> self._half_bits
        right = values & mask
        for key in keys:
            left, right = right, left ^ (mix64(right + key) & mask)
        return (right << self._half_bits) | left


def assign_shards(
    df: DataFrame, order_by: Sequence[str], shards: int, seed: int = 0
) -> DataFrame:
    """Return each row as a `row` struct with its `row_number` (by `order_by`), `shard` and `slot`.

    Shard sizes differ by at most one row, and slots are contiguous from 0. The result is
    independent of input partitioning. Nulls sort first. Rows that tie on `order_by`, including
    duplicates, get distinct positions in an unspecified order.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    # Salt with the source partition id so that tied rows can be spread over several tasks.
    sortable_df = df.select(
        struct("*").alias("row"),
        struct(*order_by).alias("rank"),
        spark_partition_id().alias("origin"),
    )
    # Range partitioning scans its input twice, so materialize it to avoid recomputation.
    sortable_df = StagingStore(df.sparkSession, "shards").save("rows", sortable_df)
    sorted_df = sortable_df.repartitionByRange("rank", "origin").sortWithinPartitions(
        "rank"
    )
    sorted_df, row_count = add_row_numbers(sorted_df.select("row"), "row_number")
    permutation = FeistelPermutation(row_count, seed)

    @arrow_udf("bigint")
    def permute_row_numbers(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    return sorted_df.withColumn("place", permute_row_numbers("row_number")).selectExpr(
        "row",
        "row_number",
        f"int(place % {shards}) AS shard",
        f"place div {shards} AS slot",
    )


def write_shards(docs_df: DataFrame, path: str, shards: int, seed: int = 0) -> None:
    """Write the documents to `path/shard=<n>/` as `slot` and `row` columns, sorted by slot.

    Assignments match `shard_assignments`. Each shard is written by multiple tasks. Every row is
    written in full, including duplicates and rows with nulls. Empty input produces no shards.
    """
    sharded_df = assign_shards(
        keyed(docs_df).select(*DOC_KEY_COLUMNS, "row"), DOC_KEY_COLUMNS, shards, seed
    )
    sharded_df = sharded_df.select("shard", "slot", "row.row").repartitionByRange(
        "shard", "slot"
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


@corpus_job
def shard_assignments(
    spark: SparkSession, data_dir: str, shards: int = 24, seed: int = 0
) -> DataFrame:
    """Assign each document a shard and slot in a shuffled corpus, balancing shards by row count.

    A document's size is the UTF-8 byte length of its text plus eight bytes for its id.
    """
    digests_df = keyed(read_corpus(spark, data_dir)).selectExpr(
        *DOC_KEY_COLUMNS,
        "doc_id",
        "bigint(octet_length(coalesce(text, ''))) + 8 AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return assign_shards(digests_df, DOC_KEY_COLUMNS, shards, seed).selectExpr(
        "row.doc_id",
        "row.size",
        "row.text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "row_number",
    )
