"""Vectorized word splitting and hashing for batches of texts."""

import string

import numpy as np
import pyarrow as pa

from rinkflow.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    sliding_uint64,
    ranges,
    sliding_reduce,
)

# SplitMix64 generator constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

SPACE = ord(" ")


def _build_translation_table(separators: str, lower_case: bool) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally lowercases."""
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower_case else table


_NOT_ALPHANUMERIC = "".join(chr(code) for code in range(128) if not chr(code).isalnum())

# Word-splitting tables. Only A-Z are lowercased, and non-ASCII characters are never separators.
CASE_SENSITIVE_TABLE = _build_translation_table(string.whitespace, lower_case=False)
LOWERCASE_TABLE = _build_translation_table(string.whitespace, lower_case=True)
STRIP_PUNCTUATION_TABLE = _build_translation_table(_NOT_ALPHANUMERIC, lower_case=True)


def translate_bytes(texts: pa.Array, table: bytes) -> RaggedArray:
    """Apply a translation table to the bytes of each text."""
    text_bytes = RaggedArray.from_binary(texts)
    return RaggedArray(
        np.frombuffer(text_bytes.values.tobytes().translate(table), np.uint8),
        text_bytes.bounds,
    )


def casefold_texts(texts: pa.Array) -> pa.Array:
    """Return each text as bytes after full Unicode case folding, under which ß matches SS.

    Word indices are preserved. Invalid UTF-8 bytes pass through unchanged.
    """
    folded = [
        text.decode(errors="surrogateescape")
        .casefold()
        .encode(errors="surrogateescape")
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]
    return pa.array(folded, pa.large_binary())


class WordSpans:
    """Word offsets for a batch of texts: word i is `texts.values[starts[i]:stops[i]]`.

    Text t contains the words from `bounds[t]` up to, but excluding, `bounds[t + 1]`.
    """

    def __init__(self, texts: pa.Array, table: bytes):
        self.texts = translate_bytes(texts, table)
        in_word = self.texts.values != SPACE
        is_continuation = np.zeros(len(in_word) + 1, bool)
        is_continuation[1:-1] = in_word[:-1] & in_word[1:]
        is_continuation[self.texts.bounds] = False
        self.starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        self.stops = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.texts.bounds)

    def spelled(self) -> pa.Array:
        """Return all words as a single binary array."""
        word_bytes = self.texts.values[self.texts.values != SPACE]
        return RaggedArray(
            word_bytes, lengths_to_offsets(self.stops - self.starts)
        ).to_binary()

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash of each word, grouped by text."""
        n_chunks = (self.stops - self.starts + 7) >> 3
        offsets = np.repeat(self.starts, n_chunks) + 8 * ranges(0, n_chunks)
        remaining = (np.repeat(self.stops, n_chunks) - offsets).view(np.uint64)
        chunks = sliding_uint64(self.texts.values)[offsets] >> (
            64 - 8 * np.minimum(remaining, 8)
        )
        prefix_sums = np.cumsum(mix64(chunks + remaining * _GOLDEN_GAMMA))[
            np.cumsum(n_chunks) - 1
        ]
        return RaggedArray(np.diff(prefix_sums, prepend=np.uint64(0)), self.bounds)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def generate_odd_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Generate pseudo-random odd 64-bit integers, reproducible across machines and versions."""
    initial_state = mix64(np.array([seed % 2**64], np.uint64))
    return (
        mix64(initial_state + np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_GAMMA)
        | 1
    )


def hash_ngrams(words: RaggedArray, size: int) -> RaggedArray:
    """Hash the n-gram of `size` words starting at each word, zero-padded at the end of each text."""
    padded = np.insert(words.values, np.repeat(words.bounds[1:], size - 1), 0)
    ngram_hashes = sliding_reduce(
        padded, size, lambda left, right: mix64(left * _GOLDEN_GAMMA + right)
    )
    starts = words.starts + (size - 1) * np.arange(len(words))
    return RaggedArray.from_slices(ngram_hashes, starts, words.lengths)
