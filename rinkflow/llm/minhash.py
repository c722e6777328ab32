"""MinHash LSH with tensored banding, for finding candidate pairs of word shingle sets.

Standard banding needs independent minhashes for every hash table. Here each document has two small
collections of half keys, and each pair of a left and a right half key is the key of one table.
Sixteen per side give 256 tables from 96 minhashes, where standard banding would compute 1,536.
"""

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rinkflow.llm.arrays import (
    Batches,
    RaggedArray,
    changes,
    append_columns,
    split_batches_by_bytes,
)
from rinkflow.llm.corpus import DOC_KEY_COLUMNS
from rinkflow.llm.words import (
    LOWERCASE_TABLE,
    WordSpans,
    hash_ngrams,
    mix64,
    generate_odd_multipliers,
)
from rinkflow.operators.joins import join_aggregated
from rinkflow.operators.reshape import aggregate

HASHES_PER_HALF = 3


@dataclass(frozen=True)
class Banding:
    """An LSH banding scheme with left and right collections of `halves` half keys each."""

    halves: int

    @staticmethod
    def for_similarity(similarity: float, false_negative_rate: float) -> "Banding":
        """Return the smallest banding that meets the false negative rate at the given similarity."""
        half_mismatch_prob = max(
            1 - similarity**HASHES_PER_HALF, false_negative_rate / 2
        )
        return Banding(
            math.ceil(math.log(false_negative_rate / 2) / math.log(half_mismatch_prob))
        )

    def half_keys(self, shingle_sets: RaggedArray) -> np.ndarray:
        """Return one row per set with its left and then its right half keys, or zeros if it is empty."""
        is_nonempty = shingle_sets.lengths > 0
        starts = shingle_sets.starts[is_nonempty]
        shingles = shingle_sets.values.astype(np.uint32)
        factors = generate_odd_multipliers(2 * self.halves * HASHES_PER_HALF).reshape(
            -1, HASHES_PER_HALF
        )
        keys = np.zeros((len(shingle_sets), len(factors)), np.uint64)
        for half_index, half_factors in enumerate(factors):
            minhashes = [
                np.minimum.reduceat(shingles * factor, starts)
                for factor in np.uint32(half_factors)
            ]
            keys[is_nonempty, half_index] = mix64(
                np.array(minhashes) + half_factors[:, None]
            ).sum(axis=0)
        return keys


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return each text's distinct shingles of `shingle_size` words, as sorted 64-bit hashes.

    A text with fewer words has one shingle, and a text without words has none.
    """
    ngrams = hash_ngrams(WordSpans(texts, LOWERCASE_TABLE).hashes(), shingle_size)
    counts = np.maximum(
        ngrams.lengths - shingle_size + 1, np.minimum(ngrams.lengths, 1)
    )
    shingles = RaggedArray.from_slices(ngrams.values, ngrams.starts, counts)
    for row in shingles:
        row.sort()
    is_distinct = changes(shingles.values)
    is_distinct[shingles.starts[counts > 0]] = True
    distinct_indices = np.flatnonzero(is_distinct)
    return RaggedArray(
        shingles.values[distinct_indices],
        np.searchsorted(distinct_indices, shingles.bounds),
    )


def compute_sketches(
    texts: DataFrame, shingle_size: int, banding: Banding
) -> DataFrame:
    """Compute each keyed row's `n_shingles`, 128-bit shingle set `digest` and half keys (`halves`)."""

    def sketch_partition(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text"):
            shingle_sets = compute_shingle_sets(batch["text"], shingle_size)
            keys = banding.half_keys(shingle_sets)
            yield append_columns(
                batch.drop_columns("text"),
                n_shingles=shingle_sets.lengths,
                digest=pa.array(
                    [hashlib.sha256(row).digest()[:16] for row in shingle_sets]
                ),
                halves=RaggedArray(
                    keys.ravel(), keys.shape[1] * np.arange(len(shingle_sets) + 1)
                ).to_lists(),
            )

    columns = "doc_id long, n_shingles long, digest binary, halves array<long>"
    texts = texts.select(*DOC_KEY_COLUMNS, "doc_id", "text")
    return texts.mapInArrow(sketch_partition, f"doc_key long, variant long, {columns}")


def find_shared_buckets(nodes: DataFrame, banding: Banding) -> DataFrame:
    """Return each `node` of each multi-node LSH `bucket`, with the bucket's minimum node as `leader`.

    A table key can only collide if both its half keys do, so only shared half keys are paired.
    Most documents produce no pairs at all.
    """
    half_keys = nodes.selectExpr("node", "posexplode(halves) AS (place, half)")
    shared_half_keys = (
        aggregate(half_keys, ["half"], size="count(*)")
        .filter("size > 1")
        .select("half")
    )
    half_keys_by_node = aggregate(
        join_aggregated(half_keys, shared_half_keys, ["half"]),
        ["node"],
        lefts=f"collect_list(IF(place < {banding.halves}, half, NULL))",
        rights=f"collect_list(IF(place < {banding.halves}, NULL, half))",
    )
    node_buckets = (
        half_keys_by_node.selectExpr("node", "explode(lefts) AS left_half", "rights")
        .selectExpr("node", "left_half", "explode(rights) AS right_half")
        .selectExpr("node", "xxhash64(left_half, right_half) AS bucket")
    )
    shared_buckets = aggregate(
        node_buckets, ["bucket"], size="count(*)", leader="min(node)"
    ).filter("size > 1")
    return join_aggregated(node_buckets, shared_buckets.drop("size"), ["bucket"])
