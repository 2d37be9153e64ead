"""Word shingling for MinHash sketches and exact text similarity."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.arrays import (
    ROLLING_BASE,
    RaggedArray,
    distinct,
    hash_strings,
    sizes_to_offsets,
    split_words,
)
from tillhouse.llm.batches import Columns

SKETCH_COLUMNS = "n_bytes long, n_shingles long, set_digest binary, signature binary"
TOKEN_TYPE = np.dtype("<u2")

_SHINGLE_BATCH_SIZE = 512


def _shingle_words(
    words: RaggedArray, width: int
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return each text's shingle offsets and an array of word codes per shingle position, padding short texts with -1."""
    counts = np.maximum(words.sizes - width + 1, words.sizes > 0)
    offsets = sizes_to_offsets(counts)
    starts = np.arange(offsets[-1]) + np.repeat(
        words.offsets[:-1] - offsets[:-1], counts
    )
    ends = np.repeat(words.offsets[1:], counts)
    positions = (starts + step for step in range(width))
    return offsets, (
        np.where(pos < ends, words.values.take(pos, mode="clip"), -1)
        for pos in positions
    )


def _minhash_signature(shingles: np.ndarray, permutations: np.ndarray) -> bytes:
    minima = np.full(len(permutations), np.iinfo(np.uint32).max, np.uint32)
    hashes = (shingles >> 32).astype(np.uint32)[:, None]
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        np.minimum(
            minima,
            (hashes[start : start + _SHINGLE_BATCH_SIZE] * permutations).min(axis=0),
            out=minima,
        )
    return minima.astype(TOKEN_TYPE).tobytes()


def sketch(texts: pa.Array, width: int, permutations: np.ndarray) -> Columns:
    """Compute each text's byte length, shingle set size, 128-bit set digest and MinHash signature.

    The signature has one token per odd 32-bit multiplier in ``permutations``.
    """
    words, vocabulary = split_words(pc.ascii_lower(texts))
    word_hashes = np.append(hash_strings(vocabulary), np.uint64(0))
    offsets, columns = _shingle_words(words, width)
    hashes = np.zeros(offsets[-1], np.uint64)
    for codes in columns:
        hashes = hashes * ROLLING_BASE + word_hashes[codes]
    shingle_sets = [distinct(hashes[start:end]) for start, end in pairwise(offsets)]
    return {
        "n_bytes": pc.binary_length(texts),
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "set_digest": [
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
        ],
        "signature": [
            _minhash_signature(shingles, permutations) for shingles in shingle_sets
        ],
    }


def build_exact_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Build each text's shingle set without hashing, so two shingles share an id only if their words are equal."""
    words, vocabulary = split_words(pc.ascii_lower(texts))
    offsets, columns = _shingle_words(words, width)
    base = len(vocabulary) + 1
    shingle_ids = np.zeros(offsets[-1], np.int64)
    for codes in columns:
        if shingle_ids.max(initial=0) >= 2**62 // base:
            shingle_ids = np.unique(shingle_ids, return_inverse=True)[1]
        shingle_ids = shingle_ids * base + codes + 1
    shingles = RaggedArray(np.unique(shingle_ids, return_inverse=True)[1], offsets)
    return RaggedArray.of_distinct(shingles.owners, shingles.values, len(texts))
