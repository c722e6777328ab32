"""Find approximate matches of known items in text, using the embedding of Chakraborty, Goldenberg and
Koucký (CGK).

A random walk scans a window of words. At each step it emits the current word, and a random bit
derived from the step and that word decides whether it advances. Two walks misaligned by an edit
quickly realign, so a small edit distance maps to a small Hamming distance. Sampling coordinates of
the embedding gives a locality-sensitive hash (LSH) key that near-duplicates tend to share.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from rinkflow.llm.arrays import RaggedArray, lengths_to_offsets, changes, ranges
from rinkflow.llm.words import hash_ngrams

# Longer items are indexed as multiple windows because walks do not stay aligned for long.
MAX_WINDOW = 64
TABLES_PER_WALK = 8
SAMPLES_PER_KEY = 4
CALIBRATION_TRIALS = 1000
EMBEDDING_CELLS = 1 << 21


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy matching thresholds. A match may differ in up to `edit_percent` of an item's words.
    `recall` is the target detection rate for matches with that many edits at random positions.
    Items shorter than `min_words` must match exactly."""

    edit_percent: int = 15
    recall: float = 0.95
    min_words: int = 5

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_percent <= 25 and 0 < self.recall < 1 and self.min_words > 0
        ):
            raise ValueError(
                "Allow 0 to 25 percent of edits, a recall below 1 and a word or more"
            )

    def edits(self, n_words: np.ndarray | int) -> np.ndarray | int:
        return n_words * self.edit_percent // 100


class Walks:
    """Independent random walks over fixed-width windows, and the coordinates sampled from each."""

    def __init__(self, width: int, n_walks: int):
        rng = np.random.default_rng([width, n_walks])
        n_steps = 2 * width + SAMPLES_PER_KEY
        self.width, self.cells = width, n_walks * n_steps
        self._coins = (
            rng.integers(2**32, size=(n_steps, n_walks, 1), dtype=np.uint32) | 1
        )
        n_tables = n_walks * TABLES_PER_WALK
        self._steps = rng.random((n_steps, n_tables)).argsort(axis=0)[:SAMPLES_PER_KEY]
        self._walk = np.arange(n_tables) // TABLES_PER_WALK
        self._weights = rng.integers(
            2**64, size=(SAMPLES_PER_KEY, n_tables, 1), dtype=np.uint64
        )

    @staticmethod
    def calibrated(width: int, n_edits: int, recall: float) -> "Walks":
        """Return enough walks to exceed `recall` by two standard errors on randomly edited windows."""
        originals, edited = _simulate_edited_windows(width, n_edits)
        for attempt in count():
            walks = Walks(width, math.ceil(1.5**attempt))
            is_found = (walks.keys(originals) == walks.keys(edited)).any(axis=0)
            if (
                is_found.mean() - 2 * is_found.std() / math.sqrt(len(is_found))
                >= recall
            ):
                return walks

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the word emitted per step, walk and window, padding with the window's last word."""
        words = windows.astype(np.uint32).ravel()
        positions = np.tile(
            self.width * np.arange(len(windows)), (self._coins.shape[1], 1)
        )
        last_positions = positions + self.width - 1
        embedding = np.empty((len(self._coins), *positions.shape), np.uint32)
        for step, multipliers in enumerate(self._coins):
            embedding[step] = words[positions]
            positions = np.minimum(
                positions + ((embedding[step] * multipliers) >> 31), last_positions
            )
        return embedding

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return the LSH keys, with one row per hash table and one column per window."""
        batch_size = max(EMBEDDING_CELLS // self.cells, 1)
        keys = []
        for start in range(0, len(windows), batch_size):
            samples = self.embed(windows[start : start + batch_size])[
                self._steps, self._walk
            ]
            keys.append((samples * self._weights).sum(axis=0))
        return np.concatenate(keys, axis=1)


def _simulate_edited_windows(width: int, n_edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate random windows and copies with random substitutions, insertions and deletions."""
    rng = np.random.default_rng([width, n_edits, CALIBRATION_TRIALS])
    shape = CALIBRATION_TRIALS, width + n_edits + 1
    edited = originals = rng.integers(2**32, size=shape)
    columns = np.arange(shape[1])
    for _ in range(n_edits):
        position = rng.integers(width, size=(CALIBRATION_TRIALS, 1))
        shift = rng.integers(-1, 2, size=(CALIBRATION_TRIALS, 1))
        source_columns = (columns + shift * (columns >= position)).clip(0, columns[-1])
        shifted = np.take_along_axis(edited, source_columns, axis=1)
        is_new = (columns == position) & (shift < 1)
        edited = np.where(is_new, rng.integers(2**32, size=shape), shifted)
    return originals[:, :width], edited[:, :width]


class _WindowHashTables:
    """LSH tables for the items that share one window width."""

    def __init__(
        self,
        items: RaggedArray,
        item_indices: np.ndarray,
        width: int,
        tolerance: MatchTolerance,
        walks_cache: dict,
    ):
        lengths = items.lengths[item_indices]
        allowed_edits = tolerance.edits(lengths)
        # By the pigeonhole principle, every match has a window with at most this many edits.
        self.max_edits = int((allowed_edits // (lengths // width)).max())
        typical_edits = math.ceil((allowed_edits * width / lengths).max())
        cache_key = width, typical_edits, tolerance.recall
        self.walks = walks_cache[cache_key] = walks_cache.get(
            cache_key
        ) or Walks.calibrated(*cache_key)

        # Windows tile each item from its start; the last window is aligned to the item's end.
        n_windows = -(-lengths // width)
        window_items = np.repeat(item_indices, n_windows)
        offsets = np.minimum(
            width * ranges(0, n_windows), items.lengths[window_items] - width
        )
        keys = self._keys_at(items.values, items.starts[window_items] + offsets)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._entries = (order % len(window_items)).astype(np.int32)
        self._owners = window_items
        self._offsets = offsets

    def candidates(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return (item, window start, offset in the item) for each pair of windows sharing a key."""
        keys = self._keys_at(words, starts)
        lower_bounds = np.searchsorted(self._keys, keys)
        hits = np.flatnonzero(self._keys.take(lower_bounds, mode="clip") == keys)
        counts = (
            np.searchsorted(self._keys, keys[hits], side="right") - lower_bounds[hits]
        )
        windows = np.repeat(hits % len(starts), counts)
        pairs = np.unique(
            windows * len(self._owners)
            + self._entries[ranges(lower_bounds[hits], counts)]
        )
        windows, entries = np.divmod(pairs, len(self._owners))
        return np.column_stack(
            [self._owners[entries], starts[windows], self._offsets[entries]]
        )

    def _keys_at(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self.walks.keys(
            words[starts[:, None] + np.arange(self.walks.width)]
        ).ravel()


class _ExactMatchTable:
    """Lookup table for same-length items too short for fuzzy matching, keyed by whole-item hash."""

    def __init__(self, items: RaggedArray, length: int):
        item_indices = np.flatnonzero(items.lengths == length)
        keys = hash_ngrams(items.take(item_indices), length).values[::length]
        self._keys, counts = np.unique(keys, return_counts=True)
        self._owners = RaggedArray(
            item_indices[np.argsort(keys)], lengths_to_offsets(counts)
        )
        self._length = length

    def search(self, texts: RaggedArray) -> list[tuple[int, int, int, int, int]]:
        """Return the first exact match of each item in each text as (text, item, 0, start, stop)."""
        keys = hash_ngrams(texts, self._length).values
        entries = np.searchsorted(self._keys, keys)
        positions = np.flatnonzero(self._keys.take(entries, mode="clip") == keys)
        rows = texts.row_of(positions)
        _, first_indices = np.unique(
            rows * len(self._keys) + entries[positions], return_index=True
        )
        matches = np.column_stack(
            [rows, entries[positions], positions - texts.starts[rows]]
        )[first_indices]
        return [
            (text, item, 0, start, start + self._length)
            for text, entry, start in matches.tolist()
            for item in self._owners[entry].tolist()
        ]


class ItemIndex:
    """Approximate match index over items given as rows of word hashes.

    Items of similar length share a window width that is within a fifth of their length. Indexes
    that share a `walks_cache` calibrate each width only once.
    """

    def __init__(
        self,
        items: RaggedArray,
        tolerance: MatchTolerance,
        walks_cache: dict | None = None,
    ):
        self._items, self._tolerance = items, tolerance
        walks_cache = {} if walks_cache is None else walks_cache
        widths = [min(tolerance.min_words, MAX_WINDOW)]
        while widths[-1] < MAX_WINDOW:
            widths.append(min(math.ceil(widths[-1] * 1.25), MAX_WINDOW))
        fuzzy_items = np.flatnonzero(items.lengths >= tolerance.min_words)
        buckets = np.searchsorted(widths, items.lengths[fuzzy_items], side="right") - 1
        self._tables = [
            _WindowHashTables(
                items,
                fuzzy_items[buckets == bucket],
                widths[bucket],
                tolerance,
                walks_cache,
            )
            for bucket in np.unique(buckets)
        ]
        self._exact_tables = [
            _ExactMatchTable(items, length)
            for length in np.unique(items.lengths).tolist()
            if 0 < length < tolerance.min_words
        ]
        self._known_pairs = np.zeros(1 << (16 * len(items.values)).bit_length(), bool)
        self._known_pairs[self._pair_bins(items)] = True

    def search(self, texts: RaggedArray) -> list[tuple[int, int, int, int, int]]:
        """Return the closest match of each item in each text as (text, item, edits, start, stop)."""
        best_matches = {}
        for text, item, start, stop in self._regions(texts):
            n_edits, span_start, span_stop = find_closest_span(
                self._items[item], texts[text][start:stop]
            )
            if n_edits <= self._tolerance.edits(len(self._items[item])):
                match = n_edits, start + span_start, start + span_stop
                best_matches[text, item] = min(
                    best_matches.get((text, item), match), match
                )
        exact_matches = [
            match for table in self._exact_tables for match in table.search(texts)
        ]
        return [(*pair, *match) for pair, match in best_matches.items()] + exact_matches

    def _pair_bins(self, texts: RaggedArray) -> np.ndarray:
        return hash_ngrams(texts, 2).values.view(np.int64) & (
            len(self._known_pairs) - 1
        )

    def _candidates(self, texts: RaggedArray) -> np.ndarray:
        """Look up every window that passes the bigram prefilter.

        Each edit introduces at most two bigrams that appear in no item. Windows with more unknown
        bigrams than the edit budget allows are skipped without being embedded.
        """
        is_unknown = ~self._known_pairs[self._pair_bins(texts)]
        prefix_sums = np.cumsum(is_unknown, dtype=np.int32) - is_unknown
        candidates = [np.empty((0, 3), np.int64)]
        for tables in self._tables:
            width = tables.walks.width
            unknown_counts = (
                prefix_sums[width - 1 :]
                - prefix_sums[: max(len(prefix_sums) - width + 1, 0)]
            )
            starts = np.flatnonzero(unknown_counts <= 2 * tables.max_edits)
            starts = starts[starts + width <= texts.bounds[texts.row_of(starts) + 1]]
            batch_size = max(EMBEDDING_CELLS // tables.walks.cells, 1)
            for offset in range(0, len(starts), batch_size):
                candidates.append(
                    tables.candidates(
                        texts.values, starts[offset : offset + batch_size]
                    )
                )
        return np.concatenate(candidates)

    def _regions(self, texts: RaggedArray) -> list[list[int]]:
        """Return the regions to verify as (text, item, start, stop), merging overlapping ones."""
        # A match with deletions is shorter than its window, so pad the end of each text.
        padding = max((tables.max_edits for tables in self._tables), default=0)
        padded = RaggedArray(
            np.insert(texts.values, np.repeat(texts.bounds[1:], padding), 1),
            texts.bounds + padding * np.arange(len(texts.bounds)),
        )
        item, position, offset = self._candidates(padded).T
        text = padded.row_of(position)
        start = position - padded.starts[text] - offset
        order = np.lexsort((start, item, text))
        text = text[order]
        item = item[order]
        start = start[order]
        length = self._items.lengths[item]
        margin = self._tolerance.edits(length) + MAX_WINDOW // 4
        start, stop = np.maximum(start - margin, 0), start + length + margin
        is_first = changes(text, item)
        is_first[1:] |= start[1:] > stop[:-1]
        is_last = np.roll(is_first, -1)
        return np.column_stack(
            [text[is_first], item[is_first], start[is_first], stop[is_last]]
        ).tolist()


def find_closest_span(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Return (edit distance, start, stop) for the span of `words` closest to `item`.

    Runs Sellers' algorithm one row at a time. Each cell is encoded as `edits * edit_cost + start`.
    """
    edit_cost = len(words) + 1
    row = np.arange(edit_cost)
    insertion_costs = edit_cost * row
    for word in item:
        next_row = row + edit_cost
        np.minimum(
            next_row[1:], row[:-1] + edit_cost * (words != word), out=next_row[1:]
        )
        row = np.minimum.accumulate(next_row - insertion_costs) + insertion_costs
    stop = int(row.argmin())
    return *divmod(int(row[stop]), edit_cost), stop
