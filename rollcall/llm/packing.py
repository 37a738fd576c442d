"""Build training batches using length buckets whose boundaries minimise padding.

Every sequence is padded to its bucket's upper boundary, so a trainer sees only a few shapes. The
boundaries are computed by dynamic programming over the length histogram, which has at most
`max_length` rows. Each bucket is then split, in pseudorandom order, into batches that fit a token
budget.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    least,
    lit,
    octet_length,
    posexplode,
    row_number,
    rpad,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from rollcall.llm.chunks import TOKEN_ID_DTYPE
from rollcall.operators.skew import Lookup
from rollcall.session import get_shuffle_partitions
from rollcall.sources.scratch import materialize


class BatchLimits(NamedTuple):
    """Upper limits on sequence length, bucket count and tokens per batch (including padding)."""

    max_length: int = 2048
    buckets: int = 16
    token_budget: int = 65_536


def plan_batches(docs: DataFrame, shape: BatchLimits = BatchLimits()) -> DataFrame:
    """Assign every token of the input rows (`doc_id`, `n_tokens`) to a batch.

    Documents longer than `max_length` are split into pieces, never truncated. Each output row is a
    sequence: doc_id, piece, token_start, n_tokens, bucket, padded_length, batch_id and its slot in
    that batch. Only the last batch of a bucket can be partially filled.

    The plan is independent of input partitioning. Null ids and duplicate rows are treated like any
    other row, a null or zero token count produces no sequence, and other columns are ignored.
    """
    return _assign_batches(
        _split_into_sequences(docs.select("doc_id", "n_tokens"), shape), shape
    )


def build_batches(
    docs: DataFrame, pad_id: int, shape: BatchLimits = BatchLimits()
) -> DataFrame:
    """Build one row per batch from (`doc_id`, `token_ids`) rows, assigned as in `plan_batches`.

    The output `token_ids` is a matrix with `padded_length` ids per row, and `sequences` holds the
    metadata for each of those rows.
    """
    token_bytes = TOKEN_ID_DTYPE.itemsize
    token_count = (octet_length("token_ids") / token_bytes).cast("bigint")
    sequences = _split_into_sequences(
        docs.select("doc_id", token_count.alias("n_tokens"), "token_ids"), shape
    )
    token_slice = col("token_ids").substr(
        col("token_start") * token_bytes + 1, col("n_tokens") * token_bytes
    )
    assigned = _assign_batches(sequences.withColumn("token_ids", token_slice), shape)

    padding = lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes())
    padded = rpad("token_ids", col("padded_length") * token_bytes, padding).alias("ids")
    metadata = struct("doc_id", "piece", "n_tokens").alias("sequence")
    rows = sort_array(collect_list(struct("slot", metadata, padded))).alias("rows")
    return (
        assigned.groupBy("batch_id", "bucket", "padded_length")
        .agg(rows)
        .withColumn("sequences", col("rows.sequence"))
        .withColumn("token_ids", unhex(array_join(transform("rows.ids", F.hex), "")))
        .drop("rows")
    )


def find_optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, max_buckets: int
) -> list[int]:
    """Return up to `max_buckets` boundaries that minimise padding. `lengths` must be ascending.

    The optimal start of the last bucket is non-decreasing in its end, so each layer of the dynamic
    programming table is filled by divide and conquer in O(n log n).
    """
    n_lengths = len(lengths)
    prefix_sums = np.append(0, np.cumsum(counts))
    # Minimum token count, including padding, for the first i lengths with the buckets allowed so far.
    min_costs = prefix_sums * np.append(0, lengths)
    backpointers = []
    for _ in range(1, min(max_buckets, n_lengths)):
        next_costs = np.zeros_like(min_costs)
        starts = np.zeros(n_lengths + 1, int)
        stack = [(1, n_lengths, 0, n_lengths - 1)]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                end = (low + high) // 2
                candidates = slice(min_start, min(max_start + 1, end))
                costs = min_costs[candidates] + lengths[end - 1] * (
                    prefix_sums[end] - prefix_sums[candidates]
                )
                next_costs[end], starts[end] = costs.min(), min_start + costs.argmin()
                stack.append((low, end - 1, min_start, starts[end]))
                stack.append((end + 1, high, starts[end], max_start))
        min_costs = next_costs
        backpointers.append(starts)

    ends = [n_lengths]
    for starts in reversed(backpointers):
        ends.append(starts[ends[-1]])
    return [int(lengths[end - 1]) for end in reversed(ends) if end]


def _split_into_sequences(docs: DataFrame, shape: BatchLimits) -> DataFrame:
    if not 0 < shape.max_length <= shape.token_budget or shape.buckets < 1:
        raise ValueError(f"No batch can have {shape}")
    token_count = col("n_tokens").cast("bigint")
    starts = sequence(lit(0), token_count - 1, lit(shape.max_length))
    sequences = docs.filter(token_count > 0).select(
        "*", posexplode(starts).alias("piece", "token_start")
    )
    length = least(token_count - col("token_start"), lit(shape.max_length))
    return sequences.withColumn("n_tokens", length.cast("int"))


def _assign_batches(sequences: DataFrame, shape: BatchLimits) -> DataFrame:
    sequences = materialize(sequences, "sequences")
    histogram = sequences.groupBy("n_tokens").count().toArrow().sort_by("n_tokens")
    lengths, counts = (
        column.to_numpy().astype(np.int64) for column in histogram.columns
    )
    boundaries = np.array(
        find_optimal_boundaries(lengths, counts, shape.buckets), np.int64
    )

    capacities = shape.token_budget // boundaries
    bucket_sizes = np.diff(
        np.cumsum(counts)[lengths.searchsorted(boundaries)], prepend=0
    )
    batch_counts = -(-bucket_sizes // capacities)

    def get_bucket_value(values: np.ndarray) -> Column:
        return _to_array_literal(values)[col("bucket")]

    bucket = size(
        F.filter(
            _to_array_literal(boundaries), lambda boundary: boundary < col("n_tokens")
        )
    )
    numbered = _number_within_buckets(sequences.withColumn("bucket", bucket))
    metadata_columns = ["doc_id", "piece", "token_start", "n_tokens"]
    return numbered.withColumn("capacity", get_bucket_value(capacities)).select(
        *metadata_columns,
        "bucket",
        get_bucket_value(boundaries).cast("int").alias("padded_length"),
        (
            get_bucket_value(np.cumsum(batch_counts) - batch_counts)
            + expr("place div capacity")
        ).alias("batch_id"),
        expr("place % capacity").cast("int").alias("slot"),
        *sequences.drop(*metadata_columns).columns,
    )


def _number_within_buckets(sequences: DataFrame) -> DataFrame:
    """Add `place`, the zero-based index of each sequence within its bucket, ordered by hash.

    One bucket may hold most of the corpus. To avoid skew, the hash space is range-partitioned by
    `lane`. Each partition is numbered separately, then offset by the row count of those before it.
    """
    partition_bits = min(
        16, (8 * get_shuffle_partitions(sequences.sparkSession)).bit_length()
    )
    hashed = sequences.withColumn("draw", xxhash64("doc_id", "piece", "n_tokens"))
    partitioned = hashed.withColumn("lane", shiftright("draw", 64 - partition_bits))

    running_total = F.sum("count").over(Window.partitionBy("bucket").orderBy("lane"))
    partition_sizes = partitioned.groupBy("bucket", "lane").count()
    offsets = partition_sizes.select(
        "bucket", "lane", (running_total - col("count")).alias("shift")
    )

    partition_window = Window.partitionBy("bucket", "lane").orderBy(
        "draw", *sequences.columns
    )
    numbered = partitioned.withColumn("place", row_number().over(partition_window) - 1)
    with_offsets = Lookup(offsets, ["bucket", "lane"]).join(
        numbered, "inner", partitioned
    )
    return with_offsets.withColumn("place", col("place") + col("shift"))


def _to_array_literal(values: np.ndarray) -> Column:
    return lit(values.tolist()).cast("array<bigint>")
