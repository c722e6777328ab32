"""Compressed FM-index over the passages of one shard, with vectorized multi-pattern search."""

import numpy as np

from rinkflow.llm.arrays import RaggedArray, lengths_to_offsets, changes

SEPARATOR = 0


class WaveletTree:
    """Wavelet tree supporting rank queries over a symbol sequence.

    Each node splits its symbol range at the frequency-weighted median, so frequent symbols have
    short paths and the total size is close to the zero-order entropy of the sequence. The bit
    vectors of all nodes are packed into one array, with a cumulative popcount per 64-bit word.
    """

    def __init__(self, symbols: np.ndarray):
        self.smaller = cum_counts = lengths_to_offsets(np.bincount(symbols))
        low = np.array([0])
        high = np.array([len(cum_counts) - 1])
        levels, n_nodes = [], 0
        while len(low):
            sizes = cum_counts[high] - cum_counts[low]
            split = np.searchsorted(cum_counts, cum_counts[low] + sizes // 2).clip(
                low + 1, high - 1
            )
            bits = symbols >= np.repeat(split, sizes)
            n_nodes += len(low)
            # The next level stores all left children, then all right children, excluding leaves.
            low = np.concatenate([low, split])
            high = np.concatenate([split, high])
            is_internal = high - low > 1
            children = np.where(
                is_internal, n_nodes + np.cumsum(is_internal) - 1, -1
            ).reshape(2, -1)
            levels.append((bits, sizes, split, children.T.ravel()))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
            symbols = symbols[
                np.repeat(is_internal, cum_counts[high] - cum_counts[low])
            ]
            low, high = low[is_internal], high[is_internal]

        bits, sizes, self._splits, self._children = map(np.concatenate, zip(*levels))
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones = lengths_to_offsets(np.bitwise_count(self._words))
        self._offsets = lengths_to_offsets(sizes)
        self._ones_before = self._count_ones(self._offsets)

    @property
    def n_bits(self) -> int:
        return int(self._offsets[-1])

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        ranks = np.empty_like(positions)
        queries = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        while len(queries):
            ones = (
                self._count_ones(self._offsets[nodes] + positions)
                - self._ones_before[nodes]
            )
            go_right = symbols >= self._splits[nodes]
            positions = np.where(go_right, ones, positions - ones)
            nodes = self._children[2 * nodes + go_right]
            ranks[queries] = positions
            active = np.flatnonzero(nodes >= 0)
            if len(active) < len(nodes):
                queries, nodes = queries[active], nodes[active]
                symbols = symbols[active]
                positions = positions[active]
        return ranks

    def _count_ones(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._ones[word_idx] + np.bitwise_count(self._words[word_idx] & mask)


class FMIndex:
    """FM-index over tokenized passages, each tagged with an owner ID.

    Stores the Burrows-Wheeler transform as a wavelet tree, a longest common prefix (LCP) array for
    shortening matches, and a range minimum query table for finding a match's minimum owner ID.
    The text and its suffix array are discarded after construction.
    """

    def __init__(self, passages: RaggedArray, owner_ids: np.ndarray):
        self._alphabet, codes = np.unique(passages.values, return_inverse=True)
        text = np.insert(codes + 1, passages.bounds[1:], SEPARATOR)
        suffixes, lcp = _build_suffix_array(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffixes - 1])
        self._common = np.concatenate([[0], lcp, [0]])
        self._shorter_before = _previous_smaller_indices(self._common)
        self._shorter_after = (
            self._size - _previous_smaller_indices(self._common[::-1])[::-1]
        )
        owner_ids = owner_ids.astype(np.min_scalar_type(owner_ids.max()))
        self._least_owners = _build_sparse_table(
            np.repeat(owner_ids, passages.lengths + 1)[suffixes]
        )

    def matching_statistics(
        self, patterns: RaggedArray, owner_limits: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each token of each pattern.

        Only passages whose owner ID is below the pattern's limit are considered. Patterns are
        scanned right to left. Each backward search step extends the match; on failure, the match
        is truncated to its longest prefix that has more occurrences.
        """
        symbols = self._symbols(patterns.values)
        match_lengths = np.zeros(len(symbols), np.int64)
        start = patterns.starts
        position = patterns.bounds[1:]
        limit = owner_limits
        low, length = np.zeros((2, len(patterns)), np.int64)
        high = np.full(len(patterns), self._size)
        while len(active := np.flatnonzero(position > start)):
            state = start, position, limit, low, high, length
            start, position, limit, low, high, length = (
                column[active] for column in state
            )
            symbol = symbols[position - 1]
            next_low, next_high = self._step_back(symbol, low, high)
            found = (symbol != SEPARATOR) & (next_low < next_high)
            found[found] = (
                self._least_owner(next_low[found], next_high[found]) < limit[found]
            )
            match_lengths[position[found] - 1] = length[found] + 1
            position = position - (found | (length == 0))

            boundary = np.where(self._common[low] >= self._common[high], low, high)
            low = np.where(found, next_low, self._shorter_before[boundary])
            high = np.where(found, next_high, self._shorter_after[boundary])
            length = np.where(found, length + 1, self._common[boundary])
        return match_lengths

    def _symbols(self, tokens: np.ndarray) -> np.ndarray:
        """Encode tokens as symbols. Unknown tokens map to the separator, which never matches."""
        indices = np.searchsorted(self._alphabet, tokens).clip(
            max=len(self._alphabet) - 1
        )
        return np.where(self._alphabet[indices] == tokens, indices + 1, SEPARATOR)

    def _step_back(
        self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return the suffix array ranges after prepending each symbol (one backward search step)."""
        ranks = self._transform.rank(np.tile(symbols, 2), np.concatenate([low, high]))
        return ranks.reshape(2, -1) + self._transform.smaller[symbols]

    def _least_owner(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        level = np.frexp(high - low)[1] - 1
        table = self._least_owners
        return np.minimum(table[level, low], table[level, high - (1 << level)])


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, built by prefix doubling, and the LCP length of each adjacent pair.

    Separators are ranked by position, so comparisons never extend past a separator.
    """
    is_separator = text == SEPARATOR
    keys = np.where(is_separator, np.cumsum(is_separator) - len(text), text)
    suffixes = np.argsort(keys)
    keys, ranks_by_level = keys[suffixes], []
    while not (is_group_start := changes(keys)).all():
        sorted_ranks = np.cumsum(is_group_start)
        ranks = np.empty(len(text), np.int32)
        ranks[suffixes] = sorted_ranks
        next_ranks = ranks.take(suffixes + (1 << len(ranks_by_level)), mode="clip")
        ranks_by_level.append(ranks)
        keys = (sorted_ranks << 32) | next_ranks
        order = np.argsort(keys, kind="stable")
        suffixes, keys = suffixes[order], keys[order]

    lcp = np.zeros(len(text) - 1, np.int64)
    for level, ranks in reversed(list(enumerate(ranks_by_level))):
        lcp += (ranks[suffixes[:-1] + lcp] == ranks[suffixes[1:] + lcp]) * (1 << level)
    return suffixes, lcp


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or 0. `values[0]` must be 0."""
    pending = np.flatnonzero(values)
    indices = np.zeros(len(values), np.int64)
    indices[pending] = pending - 1
    while len(pending := pending[values[indices[pending]] >= values[pending]]):
        indices[pending] = indices[indices[pending]]
    return indices


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a range minimum query table where `table[k, i]` is `min(values[i : i + 2**k])`."""
    table = np.tile(values, (len(values).bit_length(), 1))
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return table
