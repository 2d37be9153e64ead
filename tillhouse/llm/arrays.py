"""Vectorized tokenization and set operations on batches of texts, using flat NumPy arrays with offsets."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# 2**64 divided by the golden ratio: the usual odd multiplier for polynomial hashes.
ROLLING_BASE = np.uint64(0x9E3779B97F4A7C15)

_DENSE_COLUMNS = 4096


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading zero."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def as_bytes(strings: pa.Array) -> np.ndarray:
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


class RaggedArray(NamedTuple):
    """One integer list per text, stored contiguously: list ``i`` is ``values[offsets[i] : offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, lists: Sequence[np.ndarray]) -> RaggedArray:
        return cls(
            np.concatenate([np.empty(0, np.int32), *lists]),
            sizes_to_offsets([len(array) for array in lists]),
        )

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        return cls(
            pc.list_flatten(lists).to_numpy(),
            sizes_to_offsets(pc.list_value_length(lists).to_numpy()),
        )

    @classmethod
    def of_distinct(
        cls, list_indices: np.ndarray, values: np.ndarray, num_lists: int
    ) -> RaggedArray:
        """Group values by list index into ``num_lists`` deduplicated lists. Values must be below 2**31."""
        packed_pairs = distinct(list_indices.astype(np.int64) << 32 | values)
        return cls(
            packed_pairs.astype(np.int32),
            np.searchsorted(packed_pairs, np.arange(num_lists + 1) << 32),
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.astype(np.int32)
        )

    @property
    def sizes(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    @property
    def owners(self) -> np.ndarray:
        """The index of the list that contains each value."""
        return np.repeat(np.arange(len(self.offsets) - 1, dtype=np.int32), self.sizes)

    def totals(self, amounts: np.ndarray) -> np.ndarray:
        """Sum ``amounts`` per list, given one integer amount per value."""
        return np.diff(sizes_to_offsets(amounts)[self.offsets])

    def keep_values(self, mask: np.ndarray) -> RaggedArray:
        return RaggedArray(self.values[mask], sizes_to_offsets(mask)[self.offsets])

    def keep_lists(self, mask: np.ndarray) -> RaggedArray:
        return RaggedArray(
            self.values[np.repeat(mask, self.sizes)], sizes_to_offsets(self.sizes[mask])
        )

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, treating each list as one row's column indices in a sparse matrix of ones."""
        product = np.zeros((len(self.sizes), *weights.shape[1:]))
        is_nonempty = self.sizes > 0
        product[is_nonempty] = np.add.reduceat(
            weights.take(self.values, axis=0), self.offsets[:-1][is_nonempty]
        )
        return product


def dictionary_encode(string_lists: pa.ListArray) -> tuple[RaggedArray, pa.Array]:
    """Encode string lists as vocabulary indices, dropping empty strings. Return the indices and the vocabulary."""
    encoded = string_lists.flatten().dictionary_encode()
    codes = RaggedArray(
        encoded.indices.to_numpy(),
        sizes_to_offsets(string_lists.value_lengths().to_numpy()),
    )
    is_nonempty = pc.binary_length(encoded.dictionary).to_numpy() > 0
    return (
        codes if is_nonempty.all() else codes.keep_values(is_nonempty[codes.values])
    ), encoded.dictionary


def split_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Tokenize each text on ASCII whitespace and return the token indices and the vocabulary."""
    return dictionary_encode(pc.ascii_split_whitespace(texts))


def intersection_sizes(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Compute pairwise intersection sizes using dense matrix products over the values present on both sides."""
    universe_size = 1 + max(left.values.max(initial=0), right.values.max(initial=0))
    in_left, in_both = np.zeros((2, universe_size), bool)
    in_left[left.values] = True
    in_both[right.values] = in_left[right.values]
    value_to_column = np.where(in_both, np.cumsum(in_both) - 1, -1)
    num_columns = int(in_both.sum())
    sparse_matrices = [
        (len(sets.sizes), sets.owners, value_to_column[sets.values])
        for sets in (left, right)
    ]

    def build_dense_block(
        num_rows: int, rows: np.ndarray, columns: np.ndarray, start_column: int
    ) -> np.ndarray:
        block = np.zeros(
            (num_rows, min(_DENSE_COLUMNS, num_columns - start_column)), np.float32
        )
        in_block = (columns >= start_column) & (columns < start_column + _DENSE_COLUMNS)
        block[rows[in_block], columns[in_block] - start_column] = 1
        return block

    counts = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    for start_column in range(0, num_columns, _DENSE_COLUMNS):
        counts += (
            build_dense_block(*sparse_matrices[0], start_column)
            @ build_dense_block(*sparse_matrices[1], start_column).T
        ).astype(np.int64)
    return counts
