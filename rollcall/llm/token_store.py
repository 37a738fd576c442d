"""On-disk token id storage, compressed per document with a shared zstandard dictionary.

The dictionary compensates for short documents compressing poorly on their own. Frames are
independent, so any document can be fetched with one small read. A store directory contains:

    shards/*.zst   a header with the dictionary's SHA-256, then one zstandard frame per document
    index/         Parquet: doc_id, start, n_tokens, shard, offset, size
    manifest/      Parquet, one row: the dictionary, its hash, the id width, the tokenizer's hash

A frame holds little-endian ids of two bytes, or four if the vocabulary requires it. The header is
a skippable frame, so `zstd -D` can decompress a whole shard. The manifest is written last. Each
task attempt writes a uniquely named shard, and the index references only committed attempts.
"""

import hashlib
import struct
from collections.abc import Iterator
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, substring

from rollcall.llm.batches import (
    to_binary_array,
    byte_lengths,
    sizes_to_offsets,
    slice_by_size,
    get_bytes_and_offsets,
    sanitized_text,
)
from rollcall.llm.chunks import TOKEN_ID_DTYPE
from rollcall.llm.sampling import bounded_sample
from rollcall.llm.tokenizing import Encoder, with_token_ids
from rollcall.operators.skew import Lookup
from rollcall.session import get_shuffle_partitions
from rollcall.sources.files import exists, resolve_hadoop_path, write_new_folder
from rollcall.sources.scratch import materialize, short_lived_scratch

# Dictionary training limits: the number of documents, and the number of token ids per document.
SAMPLE_DOCUMENTS = 2000
SAMPLE_IDS = 2048
DICTIONARY_BYTES = 64 * 1024

_SKIPPABLE_FRAME_MAGIC = 0x184D2A50
_MANIFEST_SCHEMA = (
    "dictionary binary, dictionary_sha256 string, id_bytes int, tokenizer_sha256 string"
)
_INDEX_ENTRY_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, shard string, offset bigint, size bigint"


class TokenStore:
    """A token store in `folder`, which must be accessible to both Spark and `pyarrow.fs`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        file_system, path = resolve_hadoop_path(spark, f"{self.folder}/shards")
        self._shards_uri = file_system.makeQualified(path).toUri().toASCIIString()

    def write(self, docs: DataFrame, encoder: Encoder, level: int = 3) -> None:
        """Tokenize `docs` and write them in ascending `doc_id` order. The folder must not exist.

        All rows are stored, with null ids first and duplicate ids ordered by text. Null text is
        treated as empty, other columns are ignored, and empty input produces an empty store.
        """
        if exists(self.spark, self.folder):
            raise FileExistsError(f"{self.folder} exists already")
        texts_df = docs.select(
            col("doc_id").cast("bigint"), sanitized_text().alias("text")
        )
        id_type = np.dtype("<u2") if encoder.id_count <= 2**16 else TOKEN_ID_DTYPE
        shard_io = _ShardIO(
            self._shards_uri, _train_dictionary(texts_df, encoder, id_type), id_type
        )

        sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id", "text"
        )
        entries_df = sorted_df.mapInArrow(
            lambda batches: shard_io.write(batches, encoder, level), _INDEX_ENTRY_SCHEMA
        )
        with short_lived_scratch(self.spark):
            index_df = _assign_global_offsets(materialize(entries_df, "token-index"))
            write_new_folder(index_df, f"{self.folder}/index")

        manifest = [
            shard_io.dictionary,
            shard_io.digest.hex(),
            id_type.itemsize,
            encoder.sha256,
        ]
        col_names = [field.split()[0] for field in _MANIFEST_SCHEMA.split(",")]
        manifest_df = (
            self.spark.range(1, numPartitions=1)
            .select(*map(lit, manifest))
            .toDF(*col_names)
        )
        write_new_folder(manifest_df, f"{self.folder}/manifest")

    def index(self) -> DataFrame:
        """Return each document's location. `start` is its global token offset."""
        return self.spark.read.schema(_INDEX_ENTRY_SCHEMA).parquet(
            f"{self.folder}/index"
        )

    def read(self, condition: Column | None = None) -> DataFrame:
        """Return the index rows with their `token_ids`, optionally filtered by `condition`."""
        manifest = (
            self.spark.read.schema(_MANIFEST_SCHEMA)
            .parquet(f"{self.folder}/manifest")
            .first()
        )
        id_type = np.dtype(f"<u{manifest.id_bytes}")
        shard_io = _ShardIO(self._shards_uri, bytes(manifest.dictionary), id_type)
        index_df = self.index() if condition is None else self.index().filter(condition)
        # The index is much smaller than the data it references, so set the parallelism explicitly.
        partitioned_df = index_df.repartitionByRange(
            get_shuffle_partitions(self.spark), "start"
        )
        return partitioned_df.sortWithinPartitions("start").mapInArrow(
            shard_io.read, f"{_INDEX_ENTRY_SCHEMA}, token_ids binary"
        )


def _train_dictionary(
    texts_df: DataFrame, encoder: Encoder, id_type: np.dtype
) -> bytes:
    sampled_ids_df = bounded_sample(
        texts_df.select("doc_id"), SAMPLE_DOCUMENTS, "doc_id"
    )
    sample_df = texts_df.join(broadcast(sampled_ids_df), "doc_id", "left_semi")
    encoded_df = with_token_ids(
        sample_df.groupBy("doc_id").agg(F.max("text").alias("text")), encoder
    )
    rows = encoded_df.select(
        substring("token_ids", 1, SAMPLE_IDS * TOKEN_ID_DTYPE.itemsize)
    ).collect()
    samples = sorted(
        np.frombuffer(ids, TOKEN_ID_DTYPE).astype(id_type).tobytes() for (ids,) in rows
    )
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=200, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so fall back to a raw content dictionary.
        return b"".join(samples)[:DICTIONARY_BYTES]


def _assign_global_offsets(entries_df: DataFrame) -> DataFrame:
    """Convert `start` from a per-shard to a global offset. The window has one row per shard."""
    totals_df = entries_df.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))
    shard_offset = F.sum("ids").over(Window.orderBy("shard")) - col("ids")
    offset_lookup = Lookup(
        totals_df.select("shard", shard_offset.alias("before")), ["shard"]
    )
    index_df = offset_lookup.join(entries_df).withColumn(
        "start", col("start") + col("before")
    )
    return index_df.select(*entries_df.columns)


class _ShardIO:
    """Writes and reads shard files inside Spark tasks."""

    def __init__(self, uri: str, dictionary: bytes, id_type: np.dtype):
        self.uri = uri
        self.dictionary = dictionary
        self.id_type = id_type
        self.digest = hashlib.sha256(dictionary).digest()
        self.header = (
            struct.pack("<II", _SKIPPABLE_FRAME_MAGIC, len(self.digest)) + self.digest
        )

    def write(
        self, batches: Iterator[pa.RecordBatch], encoder: Encoder, level: int
    ) -> Iterator[pa.RecordBatch]:
        """Write one partition as a shard, and give its entries with `start` counted from zero."""
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_size(byte_lengths(batch["text"]))
        )
        if (first_chunk := next(chunks, None)) is None:
            return
        compress = zstandard.ZstdCompressor(
            level, zstandard.ZstdCompressionDict(self.dictionary), write_checksum=True
        ).compress
        file_system, folder = FileSystem.from_uri(self.uri)
        file_system.create_dir(folder)
        shard_name = f"{TaskContext.get().partitionId():08d}-{uuid4().hex}.zst"

        with file_system.open_output_stream(
            f"{folder}/{shard_name}", compression=None
        ) as shard:
            shard.write(self.header)
            tokens_written = 0
            for chunk in chain([first_chunk], chunks):
                data, offsets = get_bytes_and_offsets(encoder.encode(chunk["text"]))
                ids, token_offsets = (
                    data.view(TOKEN_ID_DTYPE).astype(self.id_type),
                    offsets // TOKEN_ID_DTYPE.itemsize,
                )
                frames = [
                    compress(ids[start:end].tobytes())
                    for start, end in pairwise(token_offsets)
                ]
                frame_offsets = shard.tell() + sizes_to_offsets(list(map(len, frames)))
                shard.write(b"".join(frames))
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "start": tokens_written + token_offsets[:-1],
                        "n_tokens": np.diff(token_offsets),
                        "shard": pa.repeat(shard_name, len(chunk)),
                        "offset": frame_offsets[:-1],
                        "size": np.diff(frame_offsets),
                    }
                )
                tokens_written += len(ids)

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add `token_ids` to index entries. Contiguous frames are fetched in a single read."""
        dictionary = zstandard.ZstdCompressionDict(self.dictionary)
        decompress = zstandard.ZstdDecompressor(dictionary).decompress
        for batch in batches:
            for row_slice in slice_by_size(
                batch["n_tokens"].to_numpy() * TOKEN_ID_DTYPE.itemsize
            ):
                entries = batch[row_slice]
                buffers = [decompress(frame) for frame in self._frames(entries)]
                ids = np.frombuffer(b"".join(buffers), self.id_type).astype(
                    TOKEN_ID_DTYPE
                )
                token_offsets = (
                    sizes_to_offsets(list(map(len, buffers))) // self.id_type.itemsize
                )
                yield entries.append_column(
                    "token_ids", to_binary_array(ids, token_offsets)
                )

    def _frames(self, entries: pa.RecordBatch) -> Iterator[bytes]:
        file_system, folder = FileSystem.from_uri(self.uri)
        shard_names = entries["shard"].to_numpy(zero_copy_only=False)
        starts = entries["offset"].to_numpy()
        sizes = entries["size"].to_numpy()
        is_boundary = (shard_names[1:] != shard_names[:-1]) | (
            starts[1:] != (starts + sizes)[:-1]
        )
        for run in np.split(np.arange(len(entries)), np.flatnonzero(is_boundary) + 1):
            frame_offsets = sizes_to_offsets(sizes[run])
            with file_system.open_input_file(
                f"{folder}/{shard_names[run[0]]}"
            ) as shard:
                if shard.read(len(self.header)) != self.header:
                    raise ValueError(
                        f"{shard_names[run[0]]} was written with another dictionary"
                    )
                data = shard.read_at(frame_offsets[-1], starts[run[0]])
            yield from (data[start:end] for start, end in pairwise(frame_offsets))
