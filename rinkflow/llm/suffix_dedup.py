"""Byte-level substring deduplication using a depth-limited suffix sort.

Finding duplicate substrings of a fixed length does not require a full suffix array. It is enough
to sort the suffixes by a prefix of that length: any remaining ties are duplicates. `repeats`
partitions the suffixes so that equal substrings share a bucket, and each bucket is sorted with a
most-significant-digit (MSD) radix sort.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, size, when

from rinkflow.llm.arrays import RaggedArray, changes, sliding_uint64, ranges
from rinkflow.llm.corpus import corpus_job, read_corpus
from rinkflow.llm.repeats import (
    BUCKET_PASSAGES,
    TOTAL_SPAN_LENGTH_EXPR,
    RepeatSearchConfig,
    PassageShard,
    between,
    mark_repeats,
)

WINDOW_BYTES = 100
DIGIT_BYTES = 8


def sort_suffixes(
    data: np.ndarray, suffixes: np.ndarray, groups: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted suffixes that share a `depth`-byte prefix with another in their group.

    Also returns a mask marking the start of each equivalence class. `groups` must be in ascending
    order. Each pass sorts the classes that differ in the next digit, then drops singletons. The
    sort is stable.
    """
    digits = sliding_uint64(data)
    is_class_start = changes(groups)
    for offset in range(0, depth, DIGIT_BYTES):
        digit = digits[offset:][suffixes] >> 8 * max(offset + DIGIT_BYTES - depth, 0)
        is_split = changes(digit) & ~is_class_start
        if is_split.any():
            class_ids = np.cumsum(is_class_start)
            needs_sort = np.zeros(class_ids[-1] + 1, bool)
            needs_sort[class_ids[is_split]] = True
            unsorted = np.flatnonzero(needs_sort[class_ids])
            order = unsorted[np.lexsort((digit[unsorted], class_ids[unsorted]))]
            suffixes = suffixes.copy()
            suffixes[unsorted], digit[unsorted] = suffixes[order], digit[order]
            is_class_start = is_class_start | changes(digit)
        is_singleton = (
            is_class_start & np.append(is_class_start[1:], True)[: len(is_class_start)]
        )
        if is_singleton.any():
            suffixes = suffixes[~is_singleton]
            is_class_start = is_class_start[~is_singleton]
    return suffixes, is_class_start


def _find_duplicate_windows(shard: PassageShard, window: int) -> np.ndarray:
    """Return duplicate window offsets, except each class's earliest (first after a stable sort)."""
    n_windows = shard.passages.lengths - window + 1
    suffixes = ranges(shard.passages.starts, n_windows)
    groups = np.repeat(shard.buckets, n_windows)
    suffixes, is_class_start = sort_suffixes(
        shard.passages.values, suffixes, groups, window
    )
    return suffixes[~is_class_start]


def remove_repeated_bytes(
    docs_df: DataFrame,
    window: int = WINDOW_BYTES,
    passages_per_bucket: int = BUCKET_PASSAGES,
) -> DataFrame:
    """Remove every substring of `window` bytes that has an earlier occurrence.

    That occurrence may be in the same or an earlier document. Matches are found in the original
    input and may overlap, but never cross document boundaries. Returns `row`, `doc_id`, `text`,
    the removed UTF-8 byte `spans`, `kept_bytes`, and `kept_text`, which drops partially removed
    characters. Null text is treated as empty, and text shorter than the window is unchanged. Null
    ids sort last, and identical rows are not deduplicated against each other.
    """
    anchor_length = max(window // 3, 1)
    config = RepeatSearchConfig(
        RaggedArray.from_binary,
        np.uint8,
        window,
        anchor_length,
        _find_duplicate_windows,
        passages_per_bucket,
    )

    def get_kept_segments(texts: pa.Array, spans: pa.Array) -> list[list[bytes]]:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return [
            between(text, [span.values() for span in row_spans])
            for text, row_spans in rows
        ]

    @arrow_udf("binary")
    def build_kept_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(map(b"".join, get_kept_segments(texts, spans)), pa.binary())

    @arrow_udf("string")
    def build_kept_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = get_kept_segments(texts, spans)
        decoded = (
            "".join(segment.decode(errors="ignore") for segment in segments)
            for segments in rows
        )
        return pa.array(decoded, pa.string())

    # Only send a text to the Python UDFs if it has spans to remove.
    text = coalesce("text", lit(""))
    is_unchanged = size("spans") == 0
    udf_args = when(is_unchanged, "").otherwise(text).cast("binary"), "spans"
    return mark_repeats(docs_df, config).select(
        "*",
        when(is_unchanged, text.cast("binary"))
        .otherwise(build_kept_bytes(*udf_args))
        .alias("kept_bytes"),
        when(is_unchanged, text)
        .otherwise(build_kept_text(*udf_args))
        .alias("kept_text"),
    )


@corpus_job
def repeated_bytes_report(
    spark: SparkSession, data_dir: str, window: int = WINDOW_BYTES
) -> DataFrame:
    """Report each document's total and removed byte counts, and a hash of the remaining bytes."""
    return remove_repeated_bytes(read_corpus(spark, data_dir), window).selectExpr(
        "doc_id",
        "bigint(octet_length(coalesce(text, ''))) AS n_bytes",
        f"{TOTAL_SPAN_LENGTH_EXPR} AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )
