"""Generate record linkage candidate pairs using blocking keys that tolerate a typo per text field.

Records that share a key form a block. Small blocks are compared pairwise. Oversized blocks are
split recursively on the keys of each later field, so no block is dropped or truncated.

Sub-blocks and their pairs grow faster than the record count, so neither is shuffled. Spark splits
a block only until it fits in a task. That task finishes the splitting and emits each pair with
both of its records, so the pair can be scored in the same partition.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    concat,
    get,
    least,
    length,
    lit,
    pmod,
    posexplode_outer,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from rollcall.operators import skew
from rollcall.sources.scratch import materialize

# Maximum block size for an all-pairs comparison.
MAX_SMALL_BLOCK_SIZE = 8

# Approximate number of block assignments (one record in one block) a task holds in memory.
SEATS_PER_TASK = 150_000

_PAIRS_PER_BATCH = 10_000

# The high bits of a key determine its partition. For a prefix or suffix key they hash only the
# outermost characters, so a record's assignments for the same end of a string are adjacent in the
# shuffle and compress to little more than the size of one row.
_ROUTE_SHIFT = 48
_PARTITION_PREFIX_LENGTH = 4


def edit_distance_blocking_keys(text: Column) -> Column:
    """Return blocking keys such that strings within edit distance 1 share at least one key.

    One edit leaves either the first or the last half of the shorter string intact. Either string
    could be the shorter one, so keys are generated for both the string's length and length - 1.
    """

    def build_key(text: Column, side: int, shorter_by: int) -> Column:
        take_affix = (F.left, F.right)[side]
        size = shiftright(length(text) - shorter_by, 1)
        partition_hash = xxhash64(
            lit(side), take_affix(text, least(size, lit(_PARTITION_PREFIX_LENGTH)))
        )
        affix_hash = shiftrightunsigned(
            xxhash64(lit(side), take_affix(text, size)), 64 - _ROUTE_SHIFT
        )
        return shiftleft(partition_hash, _ROUTE_SHIFT).bitwiseOR(affix_hash)

    def build_keys(text: Column) -> Column:
        keys = array(
            *(
                build_key(text, side, shorter_by)
                for shorter_by in (0, 1)
                for side in (0, 1)
            )
        )
        return when(text.isNotNull(), array_distinct(keys))

    # Inlining the keys of even a few fields generates a method too large for the JVM to compile.
    return transform(array(text), build_keys)[0]


def whole(value: Column) -> Column:
    return when(value.isNotNull(), array(xxhash64(value)))


def generate_candidate_pairs(
    records: DataFrame, fields: Sequence[Column], seeds: int
) -> DataFrame:
    """Return pairs (`a`, `b`) of `node`s that share a block, with both records. Pairs may repeat.

    Each of `fields` is an array of blocking keys, or null. Only the first `seeds` fields form
    top-level blocks. If a block is still oversized after the last field, its records are all
    paired with a single representative.

    Use the record columns, `left` and `right`, to filter pairs before writing or shuffling them.
    `records` is scanned several times and each row is replicated per block, so keep it narrow.
    """
    last = len(fields) - 1
    record = struct(
        "node", *(name for name in records.columns if name != "node")
    ).alias("left")
    assignments = _with_blocking_keys(
        records.withColumn("parent", lit(0).cast("bigint")), fields[:seeds]
    )
    assignments = _assign_blocks(assignments, records.columns)

    assignment_dfs = []
    star_pair_dfs = []
    num_assignments = 0
    while True:
        num_assignments += assignments.count()
        unskewed_df, skewed_df = skew.split_skewed_rows(assignments, ["route"])
        assignment_dfs.append(unskewed_df)
        if skewed_df is None:
            break
        skewed_df = skewed_df.withColumn("route", col("block"))
        is_oversized = col("count") > max(skew.ROWS_PER_TASK, MAX_SMALL_BLOCK_SIZE)
        oversized_blocks = (
            skewed_df.groupBy("block").count().filter(is_oversized).select("block")
        )
        oversized_blocks = skew.Lookup(oversized_blocks, ["block"])
        assignment_dfs.append(oversized_blocks.join(skewed_df, "left_anti"))
        if not oversized_blocks.bytes:
            break

        oversized_df = materialize(
            oversized_blocks.join(skewed_df, "left_semi"), "blocks"
        )
        unsplittable_df = oversized_df.filter(col("field") == last).select(
            "block", record
        )
        star_pair_dfs.append(
            skew.with_group_aggregates(
                unsplittable_df, ["block"], right=F.min("left")
            ).drop("block")
        )
        oversized_df = oversized_df.withColumns(
            {"parent": col("block"), "used": col("field")}
        )
        assignments = _assign_blocks(
            _with_blocking_keys(oversized_df, fields), [*records.columns, "used"]
        )
        assignments = assignments.filter("field > used").drop("used")

    num_partitions = max(
        records.sparkSession.sparkContext.defaultParallelism,
        ceil(num_assignments / SEATS_PER_TASK),
    )
    partition_id = pmod("route", lit(num_partitions)).cast("int").alias("task")
    assignments = reduce(DataFrame.unionByName, assignment_dfs).select(
        "parent", partition_id, "slot", *records.columns
    )
    # The keys are larger than their source record, so recompute them after the shuffle.
    partitioned_df = _with_blocking_keys(
        assignments.repartitionById(num_partitions, "task"), fields
    )
    partitioned_df = partitioned_df.select("parent", "slot", "keys", "fields", record)
    record_type = partitioned_df.schema["left"].dataType
    pairs = partitioned_df.mapInArrow(
        partial(_generate_partition_pairs, last=last),
        StructType().add("left", record_type).add("right", record_type),
    )
    pairs = reduce(DataFrame.union, star_pair_dfs, pairs)
    return pairs.selectExpr("left.node AS a", "right.node AS b", "*").filter("a > b")


def _with_blocking_keys(records: DataFrame, fields: Sequence[Column]) -> DataFrame:
    """Add each record's blocking `keys` and a parallel `fields` array of source field indices."""
    key_columns = {
        f"keys_{i}": coalesce(keys, array()) for i, keys in enumerate(fields)
    }
    field_indices = (
        array_repeat(lit(i), F.size(name)) for i, name in enumerate(key_columns)
    )
    combined_columns = {"keys": concat(*key_columns), "fields": concat(*field_indices)}
    return (
        records.withColumns(key_columns)
        .withColumns(combined_columns)
        .drop(*key_columns)
    )


def _assign_blocks(records: DataFrame, kept: Sequence[str]) -> DataFrame:
    """Assign each record to one sub-block of its `parent` per key. `slot` is the key's position."""
    # An inner explode would evaluate the keys a second time to check that the array is non-empty.
    keys = posexplode_outer("keys").alias("slot", "key")
    assignments = records.select(*kept, "parent", "fields", keys).filter(
        col("slot").isNotNull()
    )
    return assignments.withColumn("field", get("fields", "slot")).select(
        *kept,
        "parent",
        "slot",
        "field",
        xxhash64("parent", "field", "key").alias("block"),
        xxhash64("parent", "field", shiftright("key", _ROUTE_SHIFT)).alias("route"),
    )


def _generate_partition_pairs(
    batches: Iterator[pa.RecordBatch], last: int
) -> Iterator[pa.RecordBatch]:
    """Yield the record pairs from one partition's blocks and all of their sub-blocks."""
    batches = list(batches)
    if not batches:
        return
    assignments = pa.Table.from_batches(batches)
    records = assignments["left"].combine_chunks()
    nodes = records.field("node").to_numpy()
    _, first_idx, node_rank = np.unique(nodes, return_index=True, return_inverse=True)
    records = records.take(first_idx)

    for row_idx, sizes, field in _iter_sub_blocks(assignments, last):
        a, b = _pairs_in_blocks(node_rank[row_idx], sizes, field == last)
        pairs = np.sort((a * len(records) + b)[a > b])
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        for start in range(0, len(pairs), _PAIRS_PER_BATCH):
            a, b = np.divmod(pairs[start : start + _PAIRS_PER_BATCH], len(records))
            yield pa.record_batch({"left": records.take(a), "right": records.take(b)})


def _iter_sub_blocks(
    assignments: pa.Table, last: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of blocks as (row indices grouped by block, block sizes, last fields used)."""
    keys = assignments["keys"].combine_chunks()
    lengths = keys.value_lengths().to_numpy()
    row_idx = np.repeat(np.arange(len(assignments)), lengths)
    ends = np.cumsum(lengths)
    field = assignments["fields"].combine_chunks().flatten().to_numpy()
    key = keys.flatten().dictionary_encode().indices.to_numpy() * (last + 1) + field
    starts, sizes = _find_runs(row_idx * (last + 1) + field)
    next_field_start = np.repeat(starts + sizes, sizes)
    key_count = int(key.max()) + 1

    def split_blocks(
        parent: np.ndarray, key_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        block = parent * key_count + key[key_idx]
        order = np.argsort(block)
        key_idx, (starts, sizes) = key_idx[order], _find_runs(block[order])
        yield row_idx[key_idx], sizes, field[key_idx[starts]]

        # Split oversized blocks depth-first, a few at a time, to bound memory usage.
        starts = starts[sizes > MAX_SMALL_BLOCK_SIZE]
        sizes = sizes[sizes > MAX_SMALL_BLOCK_SIZE]
        for offset, count in zip(*_find_runs(np.cumsum(sizes) // SEATS_PER_TASK)):
            chunk = slice(offset, offset + count)
            used_idx = key_idx[_concat_ranges(starts[chunk], sizes[chunk])]
            num_remaining = ends[row_idx[used_idx]] - next_field_start[used_idx]
            parent_ids = np.repeat(np.arange(count), sizes[chunk])
            yield from split_blocks(
                np.repeat(parent_ids, num_remaining),
                _concat_ranges(next_field_start[used_idx], num_remaining),
            )

    _, parent = np.unique(assignments["parent"].to_numpy(), return_inverse=True)
    return split_blocks(parent, ends - lengths + assignments["slot"].to_numpy())


def _pairs_in_blocks(
    members: np.ndarray, sizes: np.ndarray, is_last_field: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate pairs of each block, with the greater member first.

    Small blocks produce all pairs. Oversized blocks on the last field produce a star, in which
    every member is paired with the smallest one.
    """
    block = np.repeat(np.arange(len(sizes)), sizes)
    ends = np.cumsum(sizes)
    star_idx = np.flatnonzero((is_last_field & (sizes > MAX_SMALL_BLOCK_SIZE))[block])
    representatives = np.minimum.reduceat(members, ends - sizes)[block[star_idx]]

    small_idx = np.flatnonzero(((sizes > 1) & (sizes <= MAX_SMALL_BLOCK_SIZE))[block])
    num_following = ends[block[small_idx]] - small_idx - 1
    left = np.append(np.repeat(members[small_idx], num_following), members[star_idx])
    right = np.append(
        members[_concat_ranges(small_idx + 1, num_following)], representatives
    )
    return np.maximum(left, right), np.minimum(left, right)


def _find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal, non-negative values."""
    starts = np.flatnonzero(np.diff(sorted_values, prepend=-1))
    return starts, np.diff(starts, append=len(sorted_values))


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )
