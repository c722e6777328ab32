"""NumPy and Arrow helpers for vectorized processing of text batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# Sized so that the arrays derived from one slice of text mostly fit in the CPU cache.
SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows in a flat array: row i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def from_binary(
        column: pa.Array, dtype: np.typing.DTypeLike = np.uint8
    ) -> RaggedArray:
        """Reinterpret the bytes of a string or binary column as `dtype`. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return RaggedArray(values, (bounds - bounds[0]) // values.itemsize)

    @staticmethod
    def from_slices(
        values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> RaggedArray:
        """Build a ragged array with one row per slice of `values`."""
        return RaggedArray(values[ranges(starts, lengths)], lengths_to_offsets(lengths))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.bounds.tolist())
        )

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def starts(self) -> np.ndarray:
        return self.bounds[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each position in `values`."""
        return np.searchsorted(self.starts, positions, side="right") - 1

    def take(self, indices: np.ndarray) -> RaggedArray:
        return RaggedArray.from_slices(
            self.values, self.bounds[indices], self.lengths[indices]
        )

    def to_binary(self) -> pa.Array:
        offsets = pa.py_buffer(self.bounds * self.values.itemsize)
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        """Convert rows of 64-bit values to an `array<bigint>` column."""
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.view(np.int64)
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `lengths` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + length - 1` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def sliding_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of `width` values by doubling. Combined subwindows may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the big-endian uint64 starting at each byte offset, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def split_batches_by_bytes(
    batches: Batches, column: str, limit: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices of about `limit` bytes of `column`. Larger rows are kept whole."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        split_points = np.flatnonzero(changes(lengths_to_offsets(sizes)[:-1] // limit))
        for start, stop in pairwise([*split_points, len(batch)]):
            yield batch[start:stop]


def rebatch_by_group(
    batches: Batches, group_col: str, weight_col: str, limit: int
) -> Batches:
    """Rebatch rows sorted by `group_col` to a total weight of about `limit`, keeping groups whole."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        group_starts = np.flatnonzero(changes(combined[group_col].to_numpy()))
        split_points = group_starts[
            changes(
                lengths_to_offsets(combined[weight_col].to_numpy())[group_starts]
                // limit
            )
        ]
        for start, stop in pairwise(split_points):
            yield combined[start:stop]
        pending = [combined[split_points[-1] :]]
    yield from pending


def append_columns(
    batch: pa.RecordBatch, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    """Return a new batch with the given columns appended."""
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | columns)
