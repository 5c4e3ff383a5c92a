"""Executor-side helpers that represent an Arrow batch's texts, words and hashes as flat arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text a task processes at a time. Its temporary arrays are tens of times larger.
_SLICE_BYTES = 2 << 20
# Odd multipliers with well-distributed bits, from the SplitMix64 generator.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(
        cls, array: pa.Array, dtype: np.typing.DTypeLike = np.uint8
    ) -> RaggedArray:
        """Build from a string or binary array without nulls, viewing its bytes as `dtype`."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, array: pa.Array) -> RaggedArray:
        """Build from an array of numeric lists, treating null lists as empty."""
        lengths = pc.list_value_length(array).fill_null(0).to_numpy()
        return cls.of_lengths(array.flatten().to_numpy(), lengths)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sums of `weights`, which is aligned element-wise with `values`."""
        non_empty = self.lengths > 0
        totals = np.zeros(len(non_empty), np.result_type(weights, np.int64))
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> RaggedArray:
        return RaggedArray.of_lengths(self.values[mask], self.sums(mask))

    def expand(self, table: RaggedArray) -> RaggedArray:
        """Replace each value with the contents of the `table` row at that index."""
        lengths = table.lengths[self.values]
        values = table.values[concat_ranges(table.offsets[self.values], lengths)]
        return RaggedArray.of_lengths(values, self.sums(lengths))

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        data = np.ascontiguousarray(self.values).view(np.uint8)
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(data),
        ]
        rows = pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)
        return rows.cast(pa.binary())


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    shifts = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return shifts + np.arange(len(shifts))


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Flag the indices below `size` covered by any range. `starts` and `ends` must be ascending."""
    starts = np.maximum(starts, np.append(0, ends)[:-1])
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def slice_by_size(sizes: pa.Array, target_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose `sizes` total about `target_size`. No row is split."""
    sizes = sizes.to_numpy().astype(np.int64)
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // target_size)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
    )


def text_slices(texts: pa.Array) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts), _SLICE_BYTES)


def word_lists(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, returning null for texts with no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def word_starts(text: RaggedArray) -> RaggedArray:
    """Return each text's word start offsets in `text.values`, splitting as `word_lists` does."""
    is_whitespace = (text.values == 32) | ((text.values >= 9) & (text.values <= 13))
    follows_boundary = np.append(True, is_whitespace)
    follows_boundary[text.offsets] = True
    starts = np.flatnonzero(follows_boundary[:-1] & ~is_whitespace)
    return RaggedArray(starts, np.searchsorted(starts, text.offsets))


def dictionary_encode_lists(lists: pa.ListArray) -> tuple[RaggedArray, pa.Array]:
    """Dictionary-encode the list elements, returning per-row indices and the dictionary."""
    encoded = lists.flatten().dictionary_encode()
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return (
        RaggedArray.of_lengths(encoded.indices.to_numpy(), lengths),
        encoded.dictionary,
    )


def word_hashes(texts: pa.Array, seed: int = 0) -> RaggedArray:
    """Return a 64-bit hash of every word in each text."""
    indices, words = dictionary_encode_lists(word_lists(texts))
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        (xxhash.xxh3_64_intdigest(w, seed) for w in word_bytes), np.uint64
    )
    return RaggedArray(hashes[indices.values], indices.offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers."""
    bits = values.view(np.uint64)
    return (bits ^ (bits >> np.uint64(31))) * _MIX


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` hashes, in about log(window_size) passes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = mix64(hashes[:-step] * _SPREAD + hashes[step:])
        current_size += step
    return hashes


def window_starts(words: RaggedArray, window_size: int) -> RaggedArray:
    """Return the start offsets in `words.values` of the windows that fit within each row."""
    counts = np.maximum(words.lengths - window_size + 1, 0)
    return RaggedArray.of_lengths(concat_ranges(words.offsets[:-1], counts), counts)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start
