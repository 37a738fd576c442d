"""Chunk-level caching to avoid tokenizing repeated text.

Byte-level BPE pre-tokenizes with `SPLIT_PATTERN` and never merges across pre-token boundaries. Some
boundaries can be detected from the adjacent bytes alone. Splitting there yields roughly word-sized
chunks. Only the few percent that miss the worker's cache need to be tokenized.
"""

import os
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollcall.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
)
from rollcall.llm.words import is_space

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Token ids are packed into a binary column. Unpack with `np.frombuffer(value, TOKEN_ID_DTYPE)`.
TOKEN_ID_DTYPE = np.dtype("<u4")

# A worker clears its cache once the cached chunks and token ids exceed this size.
CACHE_BYTES = 32 * 1024 * 1024

# Non-ASCII Unicode whitespace code points.
_MULTIBYTE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(space).encode()[-2:]) for space in _MULTIBYTE_SPACES
]
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return byte offsets where a whitespace run starts or punctuation follows an ASCII letter."""
    space_mask = is_space(data)
    space_starts = np.flatnonzero(space_mask[1:] & ~space_mask[:-1]) + 1
    suffixes = (
        data[np.maximum(space_starts - 2, 0)].astype(np.int32) << 8
        | data[space_starts - 1]
    )

    punct_offsets = np.flatnonzero(_IS_PUNCTUATION[data[1:]]) + 1
    previous_lower = data[punct_offsets - 1] | 0x20
    after_letter = (previous_lower >= ord("a")) & (previous_lower <= ord("z"))
    return np.append(
        space_starts[~np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)],
        punct_offsets[after_letter],
    )


def pack_ids(sequences: Sequence[Sequence[int]]) -> pa.Array:
    offsets = sizes_to_offsets(
        np.fromiter(map(len, sequences), np.int64, len(sequences))
    )
    return to_binary_array(
        np.fromiter(chain.from_iterable(sequences), TOKEN_ID_DTYPE, offsets[-1]),
        offsets,
    )


class ChunkEncoder:
    """Caches `encode` results per chunk, producing the same ids as encoding each full text."""

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]]):
        self._encode = encode
        self._known = self._known_ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[find_safe_splits(data)] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        chunks = to_binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = get_bytes_and_offsets(
            self._ids_of(chunks.dictionary).take(chunks.indices)
        )
        return to_binary_array(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        if self._known.nbytes + self._known_ids.nbytes > CACHE_BYTES:
            self._known = self._known_ids = pa.array([], pa.binary())
        # Arrow builds a hash table from `value_set` on every call, so pass the smaller side there.
        chunk_indices = (
            pc.index_in(self._known, value_set=chunks).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(chunk_indices >= 0)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[chunk_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        new_chunks = chunks.take(misses)
        new_ids = self._encode(
            new_chunks.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        self._known_ids = pa.concat_arrays([self._known_ids, pack_ids(new_ids)])
        self._known = pa.concat_arrays([self._known, new_chunks])
        return self._known_ids.take(cache_indices)
