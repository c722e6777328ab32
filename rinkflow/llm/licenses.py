"""Detect license names and notices using n-gram diagonal voting.

Word n-grams from the documents are joined to those from the templates. A hit at document position
p and template position t votes for diagonal p - t. An exact match falls on a single diagonal, and
each inserted or deleted word shifts it to an adjacent one, so nearby diagonals are merged into
bands. Bands with the minimum vote count for a match are joined back to their documents and
verified by word-level alignment. When there are few enough bands, Spark broadcasts them and avoids
shuffling the document text.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rinkflow.llm.arrays import (
    Batches,
    RaggedArray,
    append_columns,
    split_batches_by_bytes,
)
from rinkflow.llm.corpus import (
    DOC_KEY_COLUMNS,
    StagingStore,
    corpus_job,
    keyed,
    read_corpus,
)
from rinkflow.llm.license_templates import BASE_PHRASES, TEMPLATES, LicenseTemplate
from rinkflow.llm.words import (
    STRIP_PUNCTUATION_TABLE,
    WordSpans,
    hash_ngrams,
    translate_bytes,
)
from rinkflow.operators.joins import join_aggregated
from rinkflow.operators.reshape import aggregate, add_columns_without_pushdown

# A template uses shorter n-grams if it has fewer words, or if allowed edits could break every n-gram.
NGRAM_SIZE = 3
# Templates are broadcast, so their total size is capped.
MAX_TEMPLATE_WORDS = 500_000

_POSITION_BITS = MAX_TEMPLATE_WORDS.bit_length()
_TEMPLATE_COLUMNS = ["template", "label", "size", "drift", "least_votes"]
_CANDIDATE_COLUMNS = [*DOC_KEY_COLUMNS, "doc_id", *_TEMPLATE_COLUMNS]
_SPAN_COLUMNS = [*DOC_KEY_COLUMNS, "doc_id", "template", "label", "start", "stop"]


def find_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return one row per document span that matches a template.

    Each row has the document key and `doc_id`, the `template` index and `label`, zero-based `start`
    and `stop` word offsets, and `similarity`: the longest common subsequence (LCS) length divided
    by the length of the span or template, whichever is longer. When spans of the same template
    overlap, only the most similar is kept. Matching ignores ASCII case and punctuation. Null and
    empty texts produce no spans, `doc_id` may be null, and spans from duplicate rows appear once.
    """
    template_rows = _build_template_ngrams(templates)
    doc_ngrams = _extract_document_ngrams(
        docs, sorted({row["gram"] for row in template_rows})
    )
    schema = "template int, label string, size int, drift int, least_votes int"
    schema += ", gram int, place int, hash long, wording array<binary>"
    template_ngrams = docs.sparkSession.createDataFrame(
        pa.Table.from_pylist(template_rows), schema
    )
    hits = doc_ngrams.join(template_ngrams.hint("broadcast"), "hash").filter(
        "slice(words, at + 1, gram) = wording"
    )
    votes = hits.selectExpr(*_CANDIDATE_COLUMNS, "at - place AS diagonal", "place")
    staging = StagingStore(docs.sparkSession, "licenses")
    bands = staging.save("bands", _find_candidate_bands(votes))
    # Exact-match templates need no alignment: the n-gram join has already compared every word.
    exact_matches = bands.filter("drift = 0").selectExpr(
        *_SPAN_COLUMNS, "double(1) AS similarity"
    )
    bands_expr = "sort_array(collect_list(struct(template, start, stop)))"
    candidates = staging.save(
        "unsure",
        aggregate(bands.filter("drift > 0"), DOC_KEY_COLUMNS, bands=bands_expr),
    )
    return exact_matches.unionByName(_verify_candidates(docs, candidates, templates))


def _max_drift(n_words: int, percent: int) -> int:
    """Return the maximum number of word insertions in a match, which also bounds deletions."""
    return n_words * (100 - percent) // percent


def _min_ngram_matches(n_words: int, percent: int, ngram_size: int) -> int:
    """Return the minimum number of template n-grams that any match must preserve.

    Each insertion or deletion can end a run of matching words, and each run has `ngram_size - 1`
    fewer n-grams than words.
    """
    n_matched = np.arange(-(-n_words * percent // 100), n_words + 1)
    max_runs = 1 + (n_words - n_matched) + n_matched * (100 - percent) // percent
    return int((n_matched - (ngram_size - 1) * max_runs).min())


def _build_template_ngrams(templates: Sequence[LicenseTemplate]) -> list[dict]:
    words = WordSpans(
        pa.array([template.text for template in templates], pa.string()),
        STRIP_PUNCTUATION_TABLE,
    )
    if not 0 < len(words.starts) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"The templates must hold 1 to {MAX_TEMPLATE_WORDS} words together"
        )
    if not all(0 < template.percent <= 100 for template in templates):
        raise ValueError("The templates must ask for 1 to 100 percent of their words")
    hashes = words.hashes()
    tokens = words.spelled().to_pylist()
    rows = []
    ngrams = {n: hash_ngrams(hashes, n) for n in range(1, NGRAM_SIZE + 1)}
    for template_idx in np.flatnonzero(hashes.lengths).tolist():
        offset, n_words = hashes.starts[template_idx], len(hashes[template_idx])
        label, percent = templates[template_idx].label, templates[template_idx].percent
        n = max(n for n in ngrams if _min_ngram_matches(n_words, percent, n) > 0)
        values = (
            template_idx,
            label,
            n_words,
            _max_drift(n_words, percent),
            _min_ngram_matches(n_words, percent, n),
        )
        metadata = dict(zip(_TEMPLATE_COLUMNS, values), gram=n)
        for position, ngram_hash in enumerate(
            ngrams[n][template_idx].view(np.int64)[: n_words - n + 1]
        ):
            ngram_words = tokens[offset + position : offset + position + n]
            rows.append(
                dict(
                    metadata, place=position, hash=int(ngram_hash), wording=ngram_words
                )
            )
    return rows


def _extract_document_ngrams(docs: DataFrame, ngram_sizes: Sequence[int]) -> DataFrame:
    """Return one row per n-gram with its `hash`, word offset `at` and the document's `words`."""

    def hash_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text"):
            words = WordSpans(batch["text"], STRIP_PUNCTUATION_TABLE)
            hashes = words.hashes()
            ngrams = np.column_stack(
                [hash_ngrams(hashes, size).values for size in ngram_sizes]
            )
            yield append_columns(
                batch.drop_columns("text"),
                words=pa.ListArray.from_arrays(
                    words.bounds.astype(np.int32), words.spelled()
                ),
                hashes=RaggedArray(
                    ngrams.ravel(), len(ngram_sizes) * words.bounds
                ).to_lists(),
            )

    schema = "doc_key long, variant long, doc_id long, words array<binary>, hashes array<long>"
    hashed_docs = (
        keyed(docs)
        .select(*DOC_KEY_COLUMNS, "doc_id", "text")
        .mapInArrow(hash_batches, schema)
    )
    ngrams = hashed_docs.selectExpr(
        "* EXCEPT (hashes)", "posexplode(hashes) AS (number, hash)"
    )
    return ngrams.selectExpr(
        "* EXCEPT (number)", f"int(number div {len(ngram_sizes)}) AS at"
    )


def _find_candidate_bands(votes: DataFrame) -> DataFrame:
    """Return the word ranges [`start`, `stop`) that may contain a match.

    Diagonals at most `drift` apart are merged into one band. Bands with fewer than `least_votes`
    votes are filtered out.
    """
    # Include the template position so that only votes from duplicate rows are deduplicated.
    votes_expr = f"sort_array(collect_set(shiftleft(bigint(diagonal), {_POSITION_BITS}) + place))"
    diagonals_expr = (
        f"transform({votes_expr}, vote -> shiftright(vote, {_POSITION_BITS}))"
    )
    bounds_expr = """filter(sequence(0, size(diagonals)),
        at -> coalesce(get(diagonals, at) - get(diagonals, at - 1) > drift, true))"""
    bands_expr = """transform(slice(cuts, 2, size(cuts)), (cut, at) -> struct(
        cut - cuts[at] AS votes,
        greatest(diagonals[cuts[at]] - drift, 0) AS start,
        diagonals[cut - 1] + size + drift AS stop))"""
    pairs = add_columns_without_pushdown(
        aggregate(votes, _CANDIDATE_COLUMNS, diagonals=diagonals_expr), cuts=bounds_expr
    )
    candidates_expr = f"inline(filter({bands_expr}, band -> band.votes >= least_votes))"
    return pairs.selectExpr(*_CANDIDATE_COLUMNS, candidates_expr).select(
        *_SPAN_COLUMNS, "drift"
    )


def _verify_candidates(
    docs: DataFrame, bands: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return the spans confirmed by alignment, given one row of sorted `bands` per document."""

    def verify_batches(batches: Batches) -> Batches:
        template_words = _tokenize(
            pa.array([template.text for template in templates], pa.string())
        )
        aligners = [
            TemplateAligner(words, template.percent)
            for words, template in zip(template_words, templates)
        ]
        for batch in split_batches_by_bytes(batches, "text"):
            doc_words = _tokenize(batch["text"])
            spans = [
                (
                    row_idx,
                    template_idx,
                    band_start + start,
                    band_start + stop,
                    similarity,
                )
                for row_idx, doc_bands in enumerate(batch["bands"].to_pylist())
                for template_idx, band_start, band_stop in _merged(doc_bands)
                for start, stop, similarity in aligners[template_idx].spans(
                    doc_words[row_idx][band_start:band_stop]
                )
            ]
            if spans:
                row_indices, template_indices, starts, stops, similarities = zip(*spans)
                yield append_columns(
                    batch.drop_columns(["text", "bands"]).take(pa.array(row_indices)),
                    template=pa.array(template_indices, pa.int32()),
                    label=pa.array(
                        [templates[idx].label for idx in template_indices], pa.string()
                    ),
                    start=pa.array(starts),
                    stop=pa.array(stops),
                    similarity=pa.array(similarities),
                )

    base_schema = "doc_key long, variant long, doc_id long, template int, label string"
    candidate_docs = (
        keyed(docs)
        .select(*DOC_KEY_COLUMNS, "doc_id", "text")
        .join(bands, DOC_KEY_COLUMNS)
    )
    spans = candidate_docs.mapInArrow(
        verify_batches, f"{base_schema}, start long, stop long, similarity double"
    )
    return spans.distinct()


def _tokenize(texts: pa.Array) -> list[list[bytes]]:
    return [
        text.tobytes().split()
        for text in translate_bytes(texts, STRIP_PUNCTUATION_TABLE)
    ]


def _merged(bands: list[dict]) -> list[list[int]]:
    """Merge overlapping bands per template into [template, start, stop]. Input must be sorted."""
    merged = []
    for band in bands:
        if (
            merged
            and merged[-1][0] == band["template"]
            and band["start"] < merged[-1][2]
        ):
            merged[-1][2] = max(merged[-1][2], band["stop"])
        else:
            merged.append([band["template"], band["start"], band["stop"]])
    return merged


class TemplateAligner:
    """Finds spans whose word-level LCS similarity to a template is at least `percent`."""

    def __init__(self, wording: Sequence[bytes], percent: int):
        self._size, self._percent = len(wording), percent
        self._longest = self._size + _max_drift(self._size, percent)
        self._forward = _build_position_masks(wording)
        self._backward = _build_position_masks(reversed(wording))

    def spans(self, words: Sequence[bytes]) -> list[tuple[int, int, float]]:
        """Return (start, stop, similarity) for each match, keeping the best of overlapping spans.

        A single backward pass computes an upper bound on similarity for each start position. Each
        start enters the priority queue as a zero-length span keyed by that bound, alongside the
        spans already aligned. A start is aligned only if it is popped before a better span covers
        it, which prunes nearly all starts within a notice.
        """
        heap = [
            (-lcs_length / self._size, 0, len(words) - length)
            for length, lcs_length in self._agreement(reversed(words), self._backward)
            if 100 * lcs_length >= self._percent * self._size
        ]
        heapq.heapify(heap)
        covered, spans = bytearray(len(words)), []
        while heap:
            neg_similarity, length, start = heapq.heappop(heap)
            if not length and not covered[start]:
                for span in self._matches_from(words, start):
                    heapq.heappush(heap, span)
            elif length and 1 not in covered[start : start + length]:
                covered[start : start + length] = [1] * length
                spans.append((start, start + length, -neg_similarity))
        return sorted(spans)

    def _matches_from(
        self, words: Sequence[bytes], start: int
    ) -> Iterator[tuple[float, int, int]]:
        window = words[start : start + self._longest]
        for length, lcs_length in self._agreement(window, self._forward):
            max_length = max(self._size, length)
            if 100 * lcs_length >= self._percent * max_length:
                yield -lcs_length / max_length, length, start

    def _agreement(
        self, words: Iterable[bytes], masks: dict
    ) -> Iterator[tuple[int, int]]:
        """Yield (prefix length, LCS length) after each word that also occurs in the template.

        Uses Hyyrö's bit-parallel LCS algorithm: each cleared bit in `unmatched` represents one
        matched word.
        """
        unmatched = full_mask = (1 << self._size) - 1
        for length, word in enumerate(words, 1):
            if word in masks:
                hits = unmatched & masks[word]
                unmatched = ((unmatched + hits) | (unmatched - hits)) & full_mask
                yield length, self._size - unmatched.bit_count()


def _build_position_masks(wording: Iterable[bytes]) -> dict[bytes, int]:
    """Map each word to a bitmask of the positions where it occurs."""
    masks = {}
    for position, word in enumerate(wording):
        masks[word] = masks.get(word, 0) | 1 << position
    return masks


def _count_words(docs: DataFrame) -> DataFrame:
    def add_word_counts(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text"):
            bounds = WordSpans(batch["text"], STRIP_PUNCTUATION_TABLE).bounds
            yield append_columns(
                batch.drop_columns("text"), n_words=np.diff(bounds).astype(np.int64)
            )

    schema = "doc_key long, variant long, doc_id long, n_words long"
    return (
        keyed(docs)
        .select(*DOC_KEY_COLUMNS, "doc_id", "text")
        .mapInArrow(add_word_counts, schema)
    )


def summarize_licenses(docs: DataFrame) -> DataFrame:
    """Return the word count `n_words`, base license mentions, labels and score for each row.

    `n_base` counts base license mentions. `first_word` and `last_word` are their minimum and
    maximum start offsets, or null if there are none. `base_labels` and `labels` are sorted and
    comma-separated, or empty if nothing matches. `score` is the highest span similarity, or 0.
    """
    is_base = f"template < {len(BASE_PHRASES)}"
    match_stats = aggregate(
        find_licenses(docs),
        DOC_KEY_COLUMNS,
        n_base=f"count_if({is_base})",
        first_word=f"min(IF({is_base}, start, NULL))",
        last_word=f"max(IF({is_base}, start, NULL))",
        base_labels=f"collect_set(IF({is_base}, label, NULL))",
        labels="collect_set(label)",
        score="max(similarity)",
    )
    return join_aggregated(
        _count_words(docs), match_stats, DOC_KEY_COLUMNS, "left"
    ).selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_base, 0) AS n_base",
        "first_word",
        "last_word",
        "concat_ws(',', sort_array(base_labels)) AS base_labels",
        "concat_ws(',', sort_array(labels)) AS labels",
        "coalesce(score, 0) AS score",
    )


@corpus_job
def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses mentioned or quoted in each document."""
    return summarize_licenses(read_corpus(spark, data_dir))
