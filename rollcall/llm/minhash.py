"""Shingling and one-permutation MinHash signatures.

Each shingle is hashed once. The hash space is partitioned into bins, and a signature holds the
minimum hash of each bin. An empty bin is filled from the first non-empty bin in its own random
probe sequence (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017).
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollcall.llm.batches import sizes_to_offsets, concat_ranges
from rollcall.llm.words import NgramHasher, TokenizedTexts, splitmix64

_EMPTY_BIN = np.iinfo(np.uint64).max


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's word shingles, after ASCII lowercasing.

    A text with fewer than `shingle_size` words yields one shingle, or none if it has no words.
    """
    words = TokenizedTexts(pc.ascii_lower(texts))
    lengths = np.minimum(words.counts, shingle_size)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    hashes = NgramHasher(words)(
        concat_ranges(words.bounds[:-1], counts), np.repeat(lengths, counts)
    )
    return [
        _distinct(hashes[start:end])
        for start, end in pairwise(sizes_to_offsets(counts))
    ]


def signatures(hash_sets: list[np.ndarray], num_bins: int) -> np.ndarray:
    """Compute one MinHash signature row per set.

    The probability that two rows match in a column equals the Jaccard similarity of their sets.
    """
    hashes = np.concatenate(hash_sets)
    rows = np.repeat(np.arange(len(hash_sets)), list(map(len, hash_sets)))
    shift = np.uint64(32)
    columns = (((hashes >> shift) * np.uint64(num_bins)) >> shift).astype(np.int64)
    min_hashes = np.full(len(hash_sets) * num_bins, _EMPTY_BIN)
    np.minimum.at(min_hashes, rows * num_bins + columns, hashes)
    return _densify(min_hashes.reshape(-1, num_bins))


def compute_band_keys(signature_matrix: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, salted so that different bands get different keys."""
    salts = splitmix64(np.arange(1, signature_matrix.shape[1] + 1, dtype=np.uint64))
    salted = splitmix64(signature_matrix ^ salts)
    return salted.reshape(len(signature_matrix), num_bands, -1).sum(axis=2)


def _distinct(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    is_first = np.ones(len(sorted_hashes), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    return sorted_hashes[is_first]


def _densify(min_hashes: np.ndarray) -> np.ndarray:
    num_bins = min_hashes.shape[1]
    sort_keys = splitmix64(
        np.arange(1, num_bins * num_bins + 1, dtype=np.uint64)
    ).reshape(num_bins, num_bins)
    dense = min_hashes.copy()
    rows, columns = np.nonzero(
        (min_hashes == _EMPTY_BIN)
        & (min_hashes != _EMPTY_BIN).any(axis=1, keepdims=True)
    )
    for probe_bins in sort_keys.argsort(axis=0):
        fill_values = dense[rows, columns] = min_hashes[rows, probe_bins[columns]]
        rows = rows[fill_values == _EMPTY_BIN]
        columns = columns[fill_values == _EMPTY_BIN]
    return dense
