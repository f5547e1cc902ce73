"""Array helpers for tasks that process text in Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEBIBYTE = 2**20

# Per-row overhead, so that a slice of empty strings is also bounded in size.
_ROW_BYTES = 64

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


@dataclass(frozen=True)
class Ragged:
    """A ragged array, stored as flat values and row offsets starting at 0."""

    values: np.ndarray | pa.Array
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, array: pa.Array, dtype: type | str = np.uint8) -> "Ragged":
        """View a string or binary array as rows of ``dtype``. The array must not contain nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one value per row."""
        buffers = [
            self.offsets * self.values.itemsize,
            np.ascontiguousarray(self.values),
        ]
        buffers = [None, *map(pa.py_buffer, buffers)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray | pa.Array:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def row_numbers(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def holding(self, values: np.ndarray | pa.Array) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def where(self, wanted: np.ndarray) -> "Ragged":
        """Filter the values by the boolean mask ``wanted``, preserving all rows."""
        indices = np.flatnonzero(wanted)
        if len(indices) == len(wanted):
            return self
        return Ragged(self.values.take(indices), np.searchsorted(indices, self.offsets))

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order. The values must be numeric."""
        return Ragged.from_binary(self.to_binary().take(indices), self.values.dtype)

    def reduce(self, ufunc: np.ufunc = np.add, dtype: type | None = None) -> np.ndarray:
        """Reduce each row to a scalar, such as its sum or minimum. Empty rows yield 0."""
        nonempty = self.lengths > 0
        results = np.zeros(len(self), dtype or self.values.dtype)
        results[nonempty] = ufunc.reduceat(
            self.values, self.offsets[:-1][nonempty], dtype=dtype
        )
        return results


def _slice_offsets(values: pa.Array, slice_bytes: int) -> np.ndarray:
    """Return offsets of evenly sized slices that exceed ``slice_bytes`` by at most one value."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy() + np.int64(_ROW_BYTES)
    offsets = lengths_to_offsets(sizes)
    num_slices = -(-offsets[-1] // slice_bytes)
    return run_offsets(offsets[:-1] * num_slices // max(offsets[-1], 1))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of one column to bound a task's working memory."""
    for batch in batches:
        offsets = _slice_offsets(batch[column], slice_bytes)
        yield from (batch[start:end] for start, end in zip(offsets, offsets[1:]))
    # Workers are reused across tasks, and Arrow's pool would otherwise retain the freed memory.
    pa.default_memory_pool().release_unused()


def map_slices(
    func: Callable[[pa.Array], pa.Array], values: pa.Array, slice_bytes: int
) -> pa.Array:
    """Apply a function to each slice of a string or binary array and concatenate the results."""
    offsets = _slice_offsets(values, slice_bytes)
    return pa.concat_arrays(
        [func(values[start:end]) for start, end in zip(offsets, offsets[1:])]
    )


def split_words(texts: pa.Array, trim: str = "") -> Ragged:
    """Split texts on ASCII whitespace, stripping ``trim`` characters and dropping empty words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = pc.utf8_trim(word_lists.values, trim) if trim else word_lists.values
    is_word = pc.binary_length(words).to_numpy() > 0
    return Ragged(words, word_lists.offsets.to_numpy().astype(np.int64)).where(is_word)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values with the bijective SplitMix64 mixer."""
    hashes = values.astype(np.uint64)
    hashes += _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= multiplier
    hashes ^= hashes >> np.uint64(31)
    return hashes


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    data = Ragged.from_binary(strings)
    padded = np.append(data.values, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    num_blocks = np.maximum((data.lengths + 7) >> 3, 1)
    offsets = concat_ranges(0, num_blocks) << 3
    widths = np.minimum(np.repeat(data.lengths, num_blocks) - offsets, 8)
    blocks = (
        uint64_view[np.repeat(data.offsets[:-1], num_blocks) + offsets]
        & _LOW_BYTES[widths]
    )
    blocks += (offsets + widths).view(np.uint64) * _GOLDEN_GAMMA
    return np.diff(
        np.cumsum(mix64(blocks))[np.cumsum(num_blocks) - 1], prepend=np.uint64(0)
    )


def hash_windows(hashes: Ragged, width: int) -> Ragged:
    """Combine value hashes into one hash per sliding window of ``width`` values within a row."""
    num_windows = max(len(hashes.values) - width + 1, 0)
    combined = hashes.values[:num_windows].copy()
    for offset in range(1, width):
        combined *= _GOLDEN_GAMMA
        combined += hashes.values[offset : offset + num_windows]
    lengths = np.maximum(hashes.lengths - width + 1, 0)
    return Ragged(
        mix64(combined[concat_ranges(hashes.offsets[:-1], lengths)]),
        lengths_to_offsets(lengths),
    )
