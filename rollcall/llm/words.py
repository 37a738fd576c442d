"""Whitespace tokenization and n-gram hashing for batches of texts."""

import numpy as np
import pyarrow as pa
import xxhash

from rollcall.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
)

# Whitespace is space, tab, line feed, vertical tab, form feed and carriage return.
SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


class TokenizedTexts:
    """A batch of texts split into words, indexed consecutively across the batch.

    Word `i` is `vocabulary[ids[i]]` and spans `data[starts[i]:ends[i]]`. Text `t` spans
    `data[offsets[t]:offsets[t + 1]]` and has `counts[t]` words, starting at index `bounds[t]`.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = get_bytes_and_offsets(texts)
        is_word_byte = ~is_space(self.data)
        is_boundary = np.zeros(len(is_word_byte) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[self.offsets] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
        self.ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

        tokens = to_binary_array(
            self.data[is_word_byte], sizes_to_offsets(self.ends - self.starts)
        )
        encoded = tokens.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.ids = encoded.indices.to_numpy()

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each `size`-word n-gram within a text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )


class NgramHasher:
    """Computes a 64-bit rolling hash of any word n-gram in constant time, ignoring whitespace."""

    def __init__(self, words: TokenizedTexts):
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        num_words = len(words.ids)
        weighted = hashes[words.ids] * np.cumprod(np.full(num_words, _BASE, np.uint64))
        self._sums = np.append(np.uint64(0), np.cumsum(weighted))
        self._shifts = np.cumprod(np.full(num_words, _INVERSE_BASE, np.uint64))

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return splitmix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._shifts[starts]
        )


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom permutation of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
