"""Language identification for documents that may mix languages.

Each language is modelled as a distribution over hashed byte trigrams, estimated from all labelled
documents. Documents are split into short segments that are assumed to be monolingual.
Expectation-maximisation (EM) estimates the mixture weights, and a penalised likelihood selects the
number of languages.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from rinkflow.llm.arrays import (
    Batches,
    RaggedArray,
    lengths_to_offsets,
    append_columns,
    ranges,
    split_batches_by_bytes,
)
from rinkflow.llm.corpus import broadcast, corpus_job, read_corpus
from rinkflow.llm.words import SPACE, STRIP_PUNCTUATION_TABLE, translate_bytes
from rinkflow.operators.reshape import aggregate

UNDETERMINED = "und"

# Hash bins per language. The model is broadcast, so its total size is capped.
NUM_HASH_BINS = 1 << 16
MAX_MODEL_CELLS = 1 << 24

SEGMENT_BYTES = 32
# Interpolation weight of the mean distribution across languages, used to smooth unseen trigrams.
SMOOTHING_ALPHA = 0.01
# Log-likelihood gain required per additional language, scaled by the log of the segment count.
LANGUAGE_PENALTY = 3.0
CONVERGENCE_TOLERANCE = 1e-3

_IS_HOLDOUT = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"


@dataclass(frozen=True)
class LanguageModel:
    """Trigram log-probabilities, with one row per language and one column per hash bin."""

    languages: list[str]
    log_probabilities: np.ndarray

    def likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-language likelihoods of each segment, relative to its most likely
        language, and the segment count of each text."""
        trigrams = _hash_trigrams(texts, self.log_probabilities.shape[1])
        n_segments = -(-trigrams.lengths // SEGMENT_BYTES)
        starts = np.repeat(trigrams.starts, n_segments) + SEGMENT_BYTES * ranges(
            0, n_segments
        )
        sums = [
            np.add.reduceat(row[trigrams.values], starts)
            for row in self.log_probabilities
        ]
        # Each byte appears in three trigrams but should only count once.
        scores = np.array(sums, np.float64) / 3
        return np.exp(scores - scores.max(axis=0)), n_segments


def train_language_model(docs: DataFrame, bins: int = NUM_HASH_BINS) -> LanguageModel:
    """Train a trigram model on rows with a non-null `lang` and at least one letter in `text`.

    Rows are not deduplicated. If no rows qualify, the model contains only `und`. Raises ValueError
    if the number of languages exceeds the limit for the given `bins` (256 languages by default).
    """
    if bins < 2 or bins.bit_count() != 1:
        raise ValueError("The number of bins must be a power of two")
    labelled = docs.selectExpr("string(lang) AS lang", "string(text) AS text").filter(
        r"lang IS NOT NULL AND text RLIKE r'\p{L}'"
    )
    max_languages = MAX_MODEL_CELLS // bins
    lang_rows = labelled.select("lang").distinct().take(max_languages + 1)
    languages = sorted(row.lang for row in lang_rows) or [UNDETERMINED]
    if len(languages) > max_languages:
        raise ValueError(
            f"A model with {bins} bins holds {max_languages} languages; choose fewer bins"
        )

    def count_trigrams(batches: Batches) -> Batches:
        totals = np.zeros(len(languages) * bins, np.int64)
        for batch in split_batches_by_bytes(batches, "text"):
            trigrams = _hash_trigrams(batch["text"], bins)
            lang_idx = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            np.add.at(
                totals,
                np.repeat(lang_idx * bins, trigrams.lengths) + trigrams.values,
                1,
            )
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "seen": totals[cells]})

    cell_counts = labelled.mapInArrow(count_trigrams, "cell long, seen long")
    cell_counts = aggregate(cell_counts, ["cell"], seen="sum(seen)").toArrow()
    counts = np.zeros((len(languages), bins))
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["seen"].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    background = frequencies.mean(axis=0) + SMOOTHING_ALPHA / bins
    smoothed = (1 - SMOOTHING_ALPHA) * frequencies + SMOOTHING_ALPHA * background
    return LanguageModel(languages, np.log(smoothed).astype(np.float32))


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = LANGUAGE_PENALTY
) -> DataFrame:
    """Return `doc_id`, the primary language `lang_pred`, `score` and `languages` for each row.

    `languages` lists the selected (lang, share) pairs by descending share, with ties broken
    alphabetically. `score` is the primary language's share, smoothed with one pseudo-segment of
    unknown language so that short texts score lower. Null texts and texts without letters get
    `und`, 0 and an empty list. Predictions depend only on the text, so duplicate rows get
    identical results.
    """
    broadcast_model = broadcast(docs.sparkSession, model)

    def predict_batches(batches: Batches) -> Batches:
        labels = pa.array(broadcast_model.value.languages)
        for batch in split_batches_by_bytes(batches, "text"):
            likelihoods, n_segments = broadcast_model.value.likelihoods(batch["text"])
            weights = _select_mixture(likelihoods, n_segments, penalty).T
            order = np.argsort(-weights, axis=1, kind="stable")
            weights = np.take_along_axis(weights, order, axis=1)
            is_selected = weights > 0
            entries = pa.StructArray.from_arrays(
                [labels.take(order[is_selected]), weights[is_selected]],
                ["lang", "share"],
            )
            offsets = lengths_to_offsets(is_selected.sum(axis=1)).astype(np.int32)
            yield append_columns(
                batch.select(["doc_id", "has_letter"]),
                score=(weights[:, 0] * n_segments + 1 / len(labels)) / (n_segments + 1),
                languages=pa.ListArray.from_arrays(offsets, entries),
            )

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "string(text) AS text",
        r"text RLIKE r'\p{L}' AS has_letter",
    )
    mixture_type = "array<struct<lang string, share double>>"
    schema = f"doc_id long, has_letter boolean, score double, languages {mixture_type}"
    return texts.mapInArrow(predict_batches, schema).selectExpr(
        "doc_id",
        f"IF(has_letter, languages[0].lang, '{UNDETERMINED}') AS lang_pred",
        "IF(has_letter, score, 0) AS score",
        "IF(has_letter, languages, array()) AS languages",
    )


def _hash_trigrams(texts: pa.Array, bins: int) -> RaggedArray:
    """Pad each text with spaces and return the hash bin of each byte trigram."""
    normalised = translate_bytes(texts, STRIP_PUNCTUATION_TABLE)
    padded = np.insert(
        normalised.values, np.repeat(normalised.bounds, 2), SPACE
    ).astype(np.uint32)
    codes = (padded[:-2] << 16) | (padded[1:-1] << 8) | padded[2:]
    # Fibonacci hashing: multiply by 2**32 / golden ratio and keep the high bits.
    hashes = (codes * np.uint32(0x9E3779B1)) >> (33 - bins.bit_length())
    return RaggedArray(
        hashes.astype(np.intp),
        normalised.bounds + 2 * np.arange(len(normalised.bounds)),
    )


def _select_mixture(
    likelihoods: np.ndarray, n_segments: np.ndarray, penalty: float
) -> np.ndarray:
    """Return mixture weights by language (row) and document (column); 0 for unselected languages.

    Languages are added in descending order of their weight in the full mixture. The full mixture's
    log-likelihood is an upper bound for any subset, so the search stops for a document once even
    that bound cannot offset the penalty for another language.
    """
    n_languages = len(likelihoods)
    doc_indices = np.arange(len(n_segments))
    cost = penalty * np.log1p(n_segments)
    lang_loglik = np.add.reduceat(
        np.log(likelihoods), lengths_to_offsets(n_segments)[:-1], axis=1
    )
    best_weights = np.zeros_like(lang_loglik)
    best_score = lang_loglik.max(axis=0)
    best_weights[lang_loglik.argmax(axis=0), doc_indices] = 1

    weights, full_loglik = _fit_mixture(
        likelihoods, n_segments, np.full_like(lang_loglik, 1 / n_languages)
    )
    rank = np.argsort(np.argsort(-weights, axis=0, kind="stable"), axis=0)
    for size in range(2, n_languages + 1):
        can_improve = full_loglik - (size - 1) * cost > best_score
        if not can_improve.any():
            break
        active_likelihoods = likelihoods[:, np.repeat(can_improve, n_segments)]
        weights, score = _fit_mixture(
            active_likelihoods,
            n_segments[can_improve],
            (rank[:, can_improve] < size) / size,
        )
        score -= (size - 1) * cost[can_improve]
        is_better = score > best_score[can_improve]
        improved = doc_indices[can_improve][is_better]
        best_weights[:, improved], best_score[improved] = (
            weights[:, is_better],
            score[is_better],
        )
    return best_weights


def _fit_mixture(
    likelihoods: np.ndarray, n_segments: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM from the initial `weights` and return the fitted weights and log-likelihoods.

    Convergence is checked per document, so results do not depend on the rest of the batch.
    """
    weights = weights.copy()
    loglik = np.zeros(len(n_segments))
    active = np.arange(len(n_segments))
    while len(active):
        starts = lengths_to_offsets(n_segments)[:-1]
        joint = likelihoods * np.repeat(weights[:, active], n_segments, axis=1)
        evidence = joint.sum(axis=0)
        updated = np.add.reduceat(joint / evidence, starts, axis=1) / n_segments
        not_converged = (
            np.abs(updated - weights[:, active]).max(axis=0) > CONVERGENCE_TOLERANCE
        )
        weights[:, active], loglik[active] = updated, np.add.reduceat(
            np.log(evidence), starts
        )
        likelihoods = likelihoods[:, np.repeat(not_converged, n_segments)]
        active = active[not_converged]
        n_segments = n_segments[not_converged]
    return weights, loglik


@corpus_job
def document_languages(
    spark: SparkSession, data_dir: str, bins: int = NUM_HASH_BINS
) -> DataFrame:
    """Predict the language of every document using a model trained on 75% of the corpus.

    The remaining 25%, selected by a checksum of `doc_id`, is flagged `held_out` for evaluation.
    """
    docs = read_corpus(spark, data_dir)
    model = train_language_model(docs.filter(f"NOT {_IS_HOLDOUT}"), bins)
    return identify_languages(docs, model).selectExpr(
        "doc_id",
        f"{_IS_HOLDOUT} AS held_out",
        "lang_pred",
        "score",
        "array_join(languages.lang, ',') AS languages",
    )
