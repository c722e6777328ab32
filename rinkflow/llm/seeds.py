"""Seed-based prefiltering of corpus passages that may match an item, with no false negatives.

An item that allows k edits is split into k + 1 segments, so every match contains at least one of
them unchanged. A seed is the hash of a segment's first words. A bounded-size Bloom filter stores
the seeds of all items, and a candidate passage is the span around an n-gram that passes the filter.
"""

from dataclasses import dataclass

import numpy as np

from rinkflow.llm.arrays import RaggedArray, ranges
from rinkflow.llm.cgk import MatchTolerance
from rinkflow.llm.words import hash_ngrams, mix64

SEED_WORDS = 6

# Each seed sets this many bits in one 64-bit cell. The filter is capped at 32 MB, so its false
# positive rate keeps rising once the items exceed roughly 100 MB.
BITS_PER_SEED = 8
CELLS_PER_SEED = 4
MIN_CELLS, MAX_CELLS = 1 << 16, 1 << 22


@dataclass(frozen=True)
class Seeds:
    """Parallel arrays of each seed's `item` index, hash `code`, `length` in words, and `reach`: a
    power-of-two upper bound on how far a match of the item can extend from the seed."""

    item: np.ndarray
    code: np.ndarray
    length: np.ndarray
    reach: np.ndarray

    @staticmethod
    def of(items: RaggedArray, tolerance: MatchTolerance) -> "Seeds":
        n_segments = (tolerance.edits(items.lengths) + 1) * (items.lengths > 0)
        item_ids = np.repeat(np.arange(len(items)), n_segments)
        stride = items.lengths[item_ids] // n_segments[item_ids]
        starts = items.starts[item_ids] + stride * ranges(0, n_segments)
        lengths = np.minimum(stride, SEED_WORDS)
        hashes = np.zeros(len(item_ids), np.uint64)
        for size in np.unique(lengths).tolist():
            hashes[lengths == size] = hash_ngrams(items, size).values[
                starts[lengths == size]
            ]
        reach = 1 << np.ceil(
            np.log2(items.lengths[item_ids] + n_segments[item_ids])
        ).astype(np.int64)
        return Seeds(item_ids, hashes, lengths, reach)


def compute_seed_masks(hashes: np.ndarray, reach: np.ndarray | int) -> np.ndarray:
    """Return the bitmask that each seed sets in its Bloom filter cell, given its hash and reach."""
    mixed_hashes = mix64(hashes + np.uint64(reach))
    masks = np.zeros_like(hashes)
    for i in range(BITS_PER_SEED):
        masks |= np.uint64(1) << (mixed_hashes >> 6 * i & 63)
    return masks


def bloom_filter_size(n_seeds: int) -> int:
    """Return the number of cells: a power of two, so the low bits of a hash select its cell."""
    return min(max(1 << (CELLS_PER_SEED * n_seeds).bit_length(), MIN_CELLS), MAX_CELLS)


@dataclass(frozen=True)
class SeedBloomFilter:
    """A blocked Bloom filter of seeds. `reaches` maps each seed length to its reach values."""

    cells: np.ndarray
    reaches: dict[int, list[int]]

    def passages(
        self, texts: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray, RaggedArray]:
        """Return disjoint candidate passages: starts and stops in `texts.values`, and seed hits."""
        hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
        for length, reaches in self.reaches.items():
            hashes = hash_ngrams(texts, length).values
            cells = self.cells[hashes.view(np.int64) & (len(self.cells) - 1)]
            candidates = np.flatnonzero(cells)
            hashes = hashes[candidates]
            unset_bits = ~cells[candidates]
            for reach in reaches:
                is_hit = compute_seed_masks(hashes, reach) & unset_bits == 0
                hits.append(
                    (candidates[is_hit], np.full(is_hit.sum(), reach), hashes[is_hit])
                )
        positions, reach, hashes = map(np.concatenate, zip(*hits))
        text_ids = texts.row_of(positions)
        starts = np.maximum(positions - reach, texts.bounds[text_ids])
        order = np.argsort(starts)
        stops = np.maximum.accumulate(
            np.minimum(positions + reach, texts.bounds[text_ids + 1])[order]
        )
        first_hits = np.flatnonzero(starts[order] >= np.concatenate([[0], stops])[:-1])
        bounds = np.append(first_hits, len(order))
        return (
            starts[order][first_hits],
            stops[bounds[1:] - 1],
            RaggedArray(hashes[order], bounds),
        )
