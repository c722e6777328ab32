"""Co-locate identical token windows in the same task, regardless of corpus size.

A window's anchor is its minimizer: the n-gram within it that has the smallest hash. The anchor
depends only on the window, so identical windows have the same anchor and adjacent windows usually
share one. Each run of such adjacent windows is shuffled to its anchor's bucket as one passage. An
anchor that occurs only once cannot belong to a repeated window, so its passage is not shuffled.
Hashes are only used for partitioning; a `RepeatFinder` decides which windows are repeated.

To handle skew, an anchor with too many passages is salted across several buckets. The first
occurrence of each window in a salted bucket moves on to the next level, which uses longer anchors.
This removes duplicates and spreads out distinct windows that share a common phrase, until no bucket
needs salting.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, length, size, when

from rinkflow.llm.arrays import (
    Batches,
    RaggedArray,
    changes,
    append_columns,
    ranges,
    sliding_reduce,
    split_batches_by_bytes,
    rebatch_by_group,
)
from rinkflow.llm.corpus import (
    DOC_KEY_COLUMNS,
    StagingStore,
    deduplicate_documents,
    keyed,
)
from rinkflow.llm.words import generate_odd_multipliers
from rinkflow.operators.joins import join_aggregated
from rinkflow.operators.reshape import aggregate, union_all

# An anchor with more passages than this is salted.
BUCKET_PASSAGES = 512

# Per-task batch sizes for searching, computing anchors and extracting passages.
SHARD_WINDOWS = 1 << 17
BLOCK_WINDOWS = 1 << 16
PASSAGES_PER_BATCH = 1 << 13

# Total number of tokens covered by the `spans` column.
TOTAL_SPAN_LENGTH_EXPR = (
    "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start)"
)

_RUN_SCHEMA = (
    "doc_key long, variant long, start int, windows int, anchor long, weight byte"
)
_NEXT_LEVEL_FIELDS = {"anchor": pa.int64(), "weight": pa.int8(), "content": pa.binary()}


@dataclass(frozen=True)
class PassageShard:
    """Passages from one or more complete buckets, sorted by bucket, document and position.

    `buckets` and `documents` hold the dense rank of each passage's bucket and document.
    """

    passages: RaggedArray
    buckets: np.ndarray
    documents: np.ndarray


# Maps a shard and window size to the start offsets in `passages.values` of the windows to remove.
RepeatFinder = Callable[[PassageShard, int], np.ndarray]


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Repeat search settings. `window` and `anchor` are the window and initial anchor sizes in tokens."""

    tokenize: Callable[[pa.Array], RaggedArray]
    token_type: type
    window: int
    anchor: int
    find: RepeatFinder
    bucket_passages: int = BUCKET_PASSAGES

    def __post_init__(self) -> None:
        if not 1 <= self.anchor <= self.window:
            raise ValueError(
                "A window must hold at least one token, and all of its anchor"
            )

    def anchor_at(self, level: int) -> int:
        return self.anchor + (self.window - self.anchor) * min(level, 2) // 2

    def bucket_passages_at(self, level: int) -> int:
        """Return the salting threshold for `level`.

        It grows at later levels, where any remaining skew comes from repeats within one document.
        """
        return self.bucket_passages * 8 ** max(level - 2, 0)


def mark_repeats(docs: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Return each `row` with its `doc_id`, `text` and the token `spans` covered by repeated windows.

    Spans are maximal (start, stop) ranges in ascending order.
    """
    staging = StagingStore(docs.sparkSession, "repeats")
    texts = keyed(docs).select(*DOC_KEY_COLUMNS, "text")
    runs = _assign_buckets(_extract_runs(texts, config), config, level=0)
    runs_by_doc = aggregate(
        runs,
        DOC_KEY_COLUMNS,
        runs="collect_set(struct(bucket, salted, start, windows))",
    )
    passages = _extract_passages(
        deduplicate_documents(texts).join(
            staging.save("wanted", runs_by_doc), DOC_KEY_COLUMNS
        ),
        config,
    )
    repeated_runs = []
    for level in count(1):
        results = _search_buckets(passages, config, config.anchor_at(level))
        results, metrics = staging.save_and_measure(
            f"found-{level}", results, passages="count(content)"
        )
        repeated_runs.append(results.filter("content IS NULL"))
        if not metrics["passages"]:
            break
        passages = _assign_buckets(results.filter("content IS NOT NULL"), config, level)

    stop_expr = f"start + windows + {config.window - 1} AS stop"
    spans = staging.save(
        "spans", _merge_spans(union_all(repeated_runs).selectExpr("*", stop_expr))
    )
    staging.keep_only("spans")
    # Force a sort-merge join: spans grow with the corpus, so broadcasting on a size estimate is unsafe.
    marked = keyed(docs).drop("text").join(spans.hint("merge"), DOC_KEY_COLUMNS, "left")
    return marked.selectExpr(
        "row", "doc_id", "string(row.text) AS text", "coalesce(spans, array()) AS spans"
    )


def apply_kept_text(marked: DataFrame) -> DataFrame:
    """Replace each original row's text with `kept_text`, dropping rows that become empty.

    An int or bigint `n_chars` column is assumed to be the text length and is recomputed.
    Other columns are preserved, and rows without spans pass through unchanged.
    """
    row = col("row").withField("text", col("kept_text"))
    for field in marked.schema["row"].dataType:
        if field.simpleString() in ("n_chars:int", "n_chars:bigint"):
            row = row.withField("n_chars", length("kept_text").cast(field.dataType))
    is_unchanged = size("spans") == 0
    output_rows = when(is_unchanged, array("row")).when(
        col("kept_text") != "", array(row)
    )
    return marked.select(inline(output_rows))


def between(text: bytes, spans: Sequence[tuple[int, int]]) -> list[bytes]:
    """Return the segments of `text` before, between and after the given ascending byte spans."""
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return [text[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])]


def _extract_runs(texts: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Group the windows of every text into consecutive runs that share an anchor."""

    def generate_runs(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text"):
            tokens = config.tokenize(batch["text"])
            if tokens.lengths.max() >= config.window:
                row_indices, runs = _split_into_anchor_runs(
                    tokens, config.window, config.anchor
                )
                yield append_columns(
                    batch.select(DOC_KEY_COLUMNS).take(row_indices), **runs
                )

    return texts.mapInArrow(generate_runs, _RUN_SCHEMA)


def _assign_buckets(
    runs: DataFrame, config: RepeatSearchConfig, level: int
) -> DataFrame:
    """Keep runs with a recurring anchor and add their `bucket` and `salted` flag."""
    recurring_anchors = aggregate(runs, ["anchor"], seen="sum(weight)").filter(
        "seen > 1"
    )
    salt_count_expr = f"ceil(seen / {config.bucket_passages_at(level)})"
    return join_aggregated(runs, recurring_anchors, ["anchor"]).selectExpr(
        "* EXCEPT (anchor, weight, seen)",
        f"anchor ^ pmod(xxhash64({level}, variant, start), {salt_count_expr}) AS bucket",
        f"{salt_count_expr} > 1 AS salted",
    )


def _split_into_anchor_runs(
    tokens: RaggedArray, window_size: int, anchor_size: int
) -> tuple[np.ndarray, dict]:
    """Split each row's windows into runs by anchor and return their row indices and columns."""
    blocks = [
        _find_block_runs(tokens.values, start, window_size, anchor_size)
        for start in range(0, len(tokens.values) - window_size + 1, BLOCK_WINDOWS)
    ]
    run_starts, anchors, weights = map(np.concatenate, zip(*blocks))
    # Runs were computed on the concatenated rows, so drop windows that cross a row boundary.
    ends = np.maximum(tokens.bounds[1:] - window_size + 1, tokens.starts)
    boundaries = np.sort(
        np.concatenate([run_starts, tokens.starts, ends]), kind="stable"
    )
    starts = boundaries[:-1]
    window_counts = np.diff(boundaries)
    row_indices = tokens.row_of(starts)
    is_valid = (window_counts > 0) & (starts < ends[row_indices])
    starts = starts[is_valid]
    window_counts = window_counts[is_valid]
    row_indices = row_indices[is_valid]
    run_indices = np.searchsorted(run_starts, starts, side="right") - 1
    return row_indices, {
        "start": (starts - tokens.starts[row_indices]).astype(np.int32),
        "windows": window_counts.astype(np.int32),
        "anchor": anchors[run_indices].view(np.int64),
        "weight": weights[run_indices],
    }


def _find_block_runs(
    values: np.ndarray, start: int, window_size: int, anchor_size: int
) -> tuple[np.ndarray, ...]:
    """Return the start offset, anchor and weight of each run in a block of windows.

    In periodic text, the same anchor recurs within a few tokens. Such runs are merged, up to about
    one window length, and given a weight of 2 so that the anchor still counts as recurring.
    """
    block = values[start : start + BLOCK_WINDOWS + window_size - 1]
    multipliers = generate_odd_multipliers(anchor_size)
    multiplier = multipliers[0].astype(np.uint32)
    hashes = sliding_reduce(
        block.astype(np.uint32),
        anchor_size,
        lambda left, right: (left * multiplier) ^ right,
    )
    sort_keys = ((hashes * multiplier).astype(np.uint64) << 32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    anchor_positions = sliding_reduce(
        sort_keys, window_size - anchor_size + 1, np.minimum
    ).astype(np.uint32)
    run_starts = np.flatnonzero(changes(anchor_positions))
    anchors = (
        np.lib.stride_tricks.sliding_window_view(block, anchor_size)[
            anchor_positions[run_starts]
        ]
        @ multipliers
    )
    merged_indices = np.flatnonzero(changes(anchors, run_starts // window_size))
    weights = np.minimum(np.diff(merged_indices, append=len(run_starts)), 2).astype(
        np.int8
    )
    return start + run_starts[merged_indices], anchors[merged_indices], weights


def _extract_passages(texts: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Explode each text's `runs` into one row per run, with the run's tokens as `content`."""

    def generate_passages(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text"):
            tokens = config.tokenize(batch["text"])
            all_row_indices = np.repeat(
                np.arange(len(batch)), batch["runs"].value_lengths()
            )
            all_runs = pa.RecordBatch.from_struct_array(batch["runs"].flatten())
            for start in range(0, len(all_row_indices), PASSAGES_PER_BATCH):
                row_indices, runs = (
                    data[start : start + PASSAGES_PER_BATCH]
                    for data in (all_row_indices, all_runs)
                )
                keys = {name: batch[name].take(row_indices) for name in DOC_KEY_COLUMNS}
                yield append_columns(
                    runs,
                    **keys,
                    content=_serialize_run_tokens(
                        tokens, row_indices, runs, config.window
                    ),
                )

    base_schema = "bucket long, salted boolean, start int, windows int, doc_key long, variant long"
    return texts.mapInArrow(generate_passages, f"{base_schema}, content binary")


def _serialize_run_tokens(
    tokens: RaggedArray,
    row_indices: np.ndarray,
    runs: dict | pa.RecordBatch,
    window_size: int,
) -> pa.Array:
    starts = tokens.starts[row_indices] + runs["start"]
    lengths = np.add(runs["windows"], window_size - 1)
    return RaggedArray.from_slices(tokens.values, starts, lengths).to_binary()


def _search_buckets(
    passages: DataFrame, config: RepeatSearchConfig, next_anchor_size: int
) -> DataFrame:
    """Return runs of repeated windows, plus unresolved runs with `content` for the next level."""

    def search_shards(batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, "bucket", "windows", SHARD_WINDOWS):
            tokens = RaggedArray.from_binary(batch["content"], config.token_type)
            buckets = np.cumsum(changes(batch["bucket"].to_numpy()))
            shard = PassageShard(
                tokens,
                buckets,
                _dense_ranks(*(batch[name].to_numpy() for name in DOC_KEY_COLUMNS)),
            )
            is_repeated = np.zeros(len(tokens.values), bool)
            is_repeated[config.find(shard, config.window)] = True
            repeated_runs, _ = _group_windows_into_runs(
                batch, tokens, np.flatnonzero(is_repeated)
            )
            null_columns = {
                name: pa.nulls(len(repeated_runs), dtype)
                for name, dtype in _NEXT_LEVEL_FIELDS.items()
            }
            yield append_columns(repeated_runs, **null_columns)

            is_salted = batch["salted"].to_numpy(zero_copy_only=False)
            unresolved = ranges(
                tokens.starts[is_salted], batch["windows"].to_numpy()[is_salted]
            )
            if len(unresolved := unresolved[~is_repeated[unresolved]]):
                yield _reanchor_windows(
                    batch, tokens, unresolved, config.window, next_anchor_size
                )

    sorted_passages = passages.repartition("bucket").sortWithinPartitions(
        "bucket", *DOC_KEY_COLUMNS, "start"
    )
    return sorted_passages.mapInArrow(search_shards, f"{_RUN_SCHEMA}, content binary")


def _dense_ranks(*columns: np.ndarray) -> np.ndarray:
    order = np.lexsort(columns[::-1])
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(changes(*(column[order] for column in columns)))
    return ranks


def _group_windows_into_runs(
    passages: pa.RecordBatch, tokens: RaggedArray, window_starts: np.ndarray
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Group ascending offsets in `tokens` into per-document runs; return the runs and their offsets."""
    row_indices = np.repeat(
        np.arange(len(tokens)), np.diff(np.searchsorted(window_starts, tokens.bounds))
    )
    first_indices = np.flatnonzero(
        changes(row_indices, window_starts - np.arange(len(window_starts)))
    )
    row_indices = row_indices[first_indices]
    run_starts = window_starts[first_indices]
    runs = append_columns(
        passages.select(DOC_KEY_COLUMNS).take(row_indices),
        start=(
            passages["start"].to_numpy()[row_indices]
            + run_starts
            - tokens.starts[row_indices]
        ).astype(np.int32),
        windows=np.diff(first_indices, append=len(window_starts)).astype(np.int32),
    )
    return runs, run_starts


def _reanchor_windows(
    passages: pa.RecordBatch,
    tokens: RaggedArray,
    window_starts: np.ndarray,
    window_size: int,
    anchor_size: int,
) -> pa.RecordBatch:
    """Recompute anchors for the given windows of a shard and return the next level's passages."""
    segments, segment_starts = _group_windows_into_runs(passages, tokens, window_starts)
    tokens = RaggedArray.from_slices(
        tokens.values, segment_starts, segments["windows"].to_numpy() + window_size - 1
    )
    row_indices, runs = _split_into_anchor_runs(tokens, window_size, anchor_size)
    content = _serialize_run_tokens(tokens, row_indices, runs, window_size)
    runs["start"] += segments["start"].to_numpy()[row_indices]
    return append_columns(
        segments.select(DOC_KEY_COLUMNS).take(row_indices), **runs, content=content
    )


def _merge_spans(repeated_runs: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent intervals into one `spans` array per document."""
    window_spec = f"PARTITION BY {', '.join(DOC_KEY_COLUMNS)} ORDER BY start, stop ROWS BETWEEN UNBOUNDED PRECEDING"
    with_start_flags = repeated_runs.selectExpr(
        "*",
        f"IF(start <= max(stop) OVER ({window_spec} AND 1 PRECEDING), 0, 1) AS opens",
    )
    with_span_ids = with_start_flags.selectExpr(
        "*", f"sum(opens) OVER ({window_spec} AND CURRENT ROW) AS span"
    )
    spans = aggregate(
        with_span_ids, [*DOC_KEY_COLUMNS, "span"], start="min(start)", stop="max(stop)"
    )
    return aggregate(
        spans, DOC_KEY_COLUMNS, spans="sort_array(collect_list(struct(start, stop)))"
    )
