"""Word-level substring deduplication across documents, with one FM-index per shard.

Searching every shard for every document would be quadratic in corpus size. Instead, `repeats`
partitions passages by content, so duplicates always fall in the same shard. Each shard's passages
are indexed and then queried against that index. A span is removed wherever its matching statistic
against earlier documents reaches the threshold.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, size, when

from rinkflow.llm.arrays import RaggedArray, changes, ranges
from rinkflow.llm.corpus import WORDS_EXPR, corpus_job, read_corpus
from rinkflow.llm.fm_index import FMIndex
from rinkflow.llm.repeats import (
    BUCKET_PASSAGES,
    TOTAL_SPAN_LENGTH_EXPR,
    RepeatSearchConfig,
    PassageShard,
    between,
    mark_repeats,
)
from rinkflow.llm.words import CASE_SENSITIVE_TABLE, WordSpans

WINDOW_WORDS = 50


def _hash_words(texts: pa.Array) -> RaggedArray:
    return WordSpans(texts, CASE_SENSITIVE_TABLE).hashes()


def _find_cross_document_repeats(shard: PassageShard, window: int) -> np.ndarray:
    """Return the positions whose matching statistic against earlier documents is at least `window`.

    Identical passages are indexed once, under their earliest document. Later duplicates all have
    the same matches, so only one is queried. Each bucket's first passage has no earlier match.
    """
    passages = shard.passages
    content_ids = passages.to_binary().dictionary_encode().indices.to_numpy()
    order = np.lexsort((shard.documents, content_ids))
    originals = order[changes(content_ids[order])]
    index = FMIndex(passages.take(originals), shard.documents[originals])

    candidates = np.flatnonzero(~changes(shard.buckets))
    is_duplicate = shard.documents > shard.documents[originals][content_ids]
    _, unique_indices, inverse_indices = np.unique(
        (2 * content_ids + is_duplicate)[candidates],
        return_index=True,
        return_inverse=True,
    )
    queries = passages.take(candidates[unique_indices])
    match_lengths = index.matching_statistics(
        queries, shard.documents[candidates[unique_indices]]
    )
    is_match = RaggedArray(match_lengths >= window, queries.bounds).take(
        inverse_indices
    )
    return ranges(passages.starts[candidates], is_match.lengths)[is_match.values]


def remove_repeated_words(
    docs_df: DataFrame,
    window: int = WINDOW_WORDS,
    passages_per_bucket: int = BUCKET_PASSAGES,
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in an earlier document.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalization. Matches
    are found in the original input, and repeats within one document are kept. Returns `row`,
    `doc_id`, `text`, the removed word `spans`, and `kept_text`, which excludes those spans and
    their trailing whitespace. Null text is treated as empty, and text shorter than the window is
    unchanged. Null ids sort last, and identical rows are not deduplicated against each other.
    """
    anchor_length = max(window // 6, 1)
    config = RepeatSearchConfig(
        _hash_words,
        np.uint64,
        window,
        anchor_length,
        _find_cross_document_repeats,
        passages_per_bucket,
    )

    @arrow_udf("binary")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        words = WordSpans(texts, CASE_SENSITIVE_TABLE)
        kept_texts = []
        starts = RaggedArray(words.starts, words.bounds)
        for row, (text, row_spans) in enumerate(
            zip(texts.to_pylist(), spans.to_pylist())
        ):
            offsets = np.append(starts[row] - words.texts.bounds[row], len(text))
            byte_spans = [
                (offsets[span["start"]], offsets[span["stop"]]) for span in row_spans
            ]
            kept_texts.append(b"".join(between(text, byte_spans)))
        return pa.array(kept_texts, pa.binary())

    # Only send a text to the Python UDF if it has spans to remove.
    text = coalesce("text", lit(""))
    is_unchanged = size("spans") == 0
    deduped_text = remove_spans(
        when(is_unchanged, "").otherwise(text).cast("binary"), "spans"
    ).cast("string")
    kept_text = when(is_unchanged, text).otherwise(deduped_text)
    return mark_repeats(docs_df, config).withColumn("kept_text", kept_text)


@corpus_job
def repeated_words_report(
    spark: SparkSession, data_dir: str, window: int = WINDOW_WORDS
) -> DataFrame:
    """Report each document's total and removed word counts, and a hash of the remaining words."""
    deduped_df = remove_repeated_words(read_corpus(spark, data_dir), window)
    kept_text_df = deduped_df.selectExpr(
        "doc_id", f"{TOTAL_SPAN_LENGTH_EXPR} AS n_removed", "kept_text AS text"
    )
    return kept_text_df.selectExpr(
        "doc_id", "n_removed", f"{WORDS_EXPR} AS words"
    ).selectExpr(
        "doc_id",
        "size(words) + n_removed AS n_words",
        "n_removed",
        "sha2(concat_ws(' ', words), 256) AS kept_sha256",
    )
