"""Ragged arrays: batches of strings or lists stored as flat NumPy arrays of values and offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 5 * 2**20


class RaggedArray(NamedTuple):
    """Lists stored contiguously: list `i` is `values[offsets[i] : offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_strings(cls, strings: pa.Array) -> RaggedArray:
        """Create a zero-copy view of the bytes of `strings`, which must not contain nulls."""
        if not len(strings):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        """Convert an Arrow array of numeric lists, treating null lists as empty."""
        sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls.of_sizes(lists.flatten().to_numpy(zero_copy_only=False), sizes)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of each value's parent list."""
        return np.repeat(np.arange(len(self.offsets) - 1, dtype=np.int32), self.sizes)

    def places(self) -> np.ndarray:
        """Return each value's position within its list."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.sizes)

    def sums(self) -> np.ndarray:
        """Sum each list of integers. Sums of hashes wrap around on overflow."""
        prefix_sums = np.cumsum(self.values)
        return np.diff(
            np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[self.offsets]
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter each list to the values where `mask` is true."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> RaggedArray:
        """Return a copy with each list sorted and deduplicated."""
        sorted_lists = RaggedArray(self.values.copy(), self.offsets)
        for values in sorted_lists.lists():
            values.sort()
        return sorted_lists.where(mark_run_starts(sorted_lists.values, self.owners()))

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select the lists at `indices`, in the given order."""
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        return RaggedArray.of_sizes(
            self.values[concat_ranges(self.offsets[indices], sizes)], sizes
        )

    def lists(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each list."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each (start, size) pair."""
    shifts = starts - (np.cumsum(sizes) - sizes)
    return np.repeat(shifts, sizes) + np.arange(sizes.sum())


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous row in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to unsigned 64-bit hashes using SplitMix64."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string from the hashes of its (position, byte) pairs."""
    flat = RaggedArray.of_strings(strings)
    return splitmix64(
        RaggedArray(splitmix64(flat.places() << 8 | flat.values), flat.offsets).sums()
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Split on ASCII whitespace and return the distinct words and each text's indices into them."""
    parts = pc.ascii_split_whitespace(texts)
    strings = parts.flatten()
    is_word = pc.binary_length(strings).to_numpy() > 0
    words = strings.filter(is_word).dictionary_encode()
    sizes = RaggedArray.of_sizes(is_word, pc.list_value_length(parts).to_numpy()).sums()
    return words.dictionary, RaggedArray.of_sizes(words.indices.to_numpy(), sizes)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose weight, excluding the last row, is below `limit`."""
    starts = np.flatnonzero(mark_run_starts((np.cumsum(weights) - weights) // limit))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(weights)]))


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield chunks of about `chunk_bytes` bytes without splitting any text."""
    return (
        texts[span]
        for span in slice_by_weight(pc.binary_length(texts).to_numpy(), chunk_bytes)
    )


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batches of whole rows, each with about `chunk_bytes` bytes of `text`."""
    for batch in batches:
        for span in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
        ):
            yield batch[span]
