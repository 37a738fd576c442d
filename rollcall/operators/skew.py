"""Skew-resistant joins and aggregations.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
Here the unique-key side is nearly always an aggregate, so these joins salt the keys explicitly.
"""

import re
from collections.abc import Sequence
from math import ceil
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from rollcall.functions.columns import exactly
from rollcall.session import get_shuffle_partitions
from rollcall.sources.files import BYTES_PER_TASK
from rollcall.sources.scratch import materialize, new_scratch_path

# A key is salted when its row count exceeds the per-task limit or the average shuffle partition
# size. Keys with very few rows are never worth salting.
ROWS_PER_TASK = 100_000
_MIN_SKEW_ROWS = 200

# Maximum size of a broadcast table.
BROADCAST_BYTES = 32 * 1024 * 1024

# Maximum number of batch keys to push down to a scan as an IN filter.
NAMED_KEYS = 1000

_NUM_BUCKETS = 16_384
_ROW_OVERHEAD_BYTES = 32
_UNHASHABLE = re.compile(r"\bmap<|\bvariant\b(?!:)")


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    count_in: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to `lookup_df`, which has one row per join key, salting any skewed keys.

    `how` is `left`, `inner`, `left_semi` or `left_anti`. Key frequencies are counted first, in a
    separate pass. If `rows` is expensive to compute twice, pass a cheaper DataFrame with the same
    keys as `count_in`. The counts affect only the partitioning, never the result.
    """
    salt_count = _salt_count_per_key(rows if count_in is None else count_in, keys)
    return _join_with_salt(rows, lookup_df, keys, how, salt_count)


def split_skewed_rows(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `rows` into (non-skewed, skewed) by key. The second is None if there is no skew."""
    salt_count = _salt_count_per_key(rows, keys)
    return (
        (rows, None)
        if salt_count is None
        else (rows.filter(salt_count == 1), rows.filter(salt_count > 1))
    )


def salted_repartition(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys`, salting skewed keys to spread them over several partitions."""
    salt_count = _salt_count_per_key(rows, keys)
    salt_cols = [] if salt_count is None else [_salt(rows, salt_count)]
    return rows.repartition(
        get_shuffle_partitions(rows.sparkSession), *keys, *salt_cols
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, like a window aggregation that tolerates skew.

    Non-skewed groups use a window, which takes one shuffle. Skewed groups use partial
    aggregation and are joined back. The keys must not be null.
    """
    group_window = Window.partitionBy(*keys)
    window_cols = {name: agg.over(group_window) for name, agg in aggregates.items()}
    salt_count = _salt_count_per_key(rows, keys)
    if salt_count is None:
        return rows.withColumns(window_cols)
    skewed_df = rows.filter(salt_count > 1)
    agg_df = skewed_df.groupBy(*keys).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    joined_df = _join_with_salt(skewed_df, agg_df, keys, "inner", salt_count)
    return rows.filter(salt_count == 1).withColumns(window_cols).unionByName(joined_df)


class Lookup:
    """A lookup table with one row per key that is usually small enough to broadcast.

    The table is materialized once and its size estimated. If it fits the broadcast threshold,
    joins broadcast it to avoid shuffling the other side. Otherwise they use a salted join.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        metrics = Observation()
        row_bytes = (
            octet_length(struct(*df.columns).cast("string")) + _ROW_OVERHEAD_BYTES
        )
        self.keys = list(keys)
        self.table = materialize(
            df.observe(metrics, F.sum(row_bytes).alias("bytes")), "lookup"
        )
        self.bytes = metrics.get["bytes"] or 0
        self.fits = self.bytes <= BROADCAST_BYTES

    def join(
        self, rows: DataFrame, how: str = "left", count_in: DataFrame | None = None
    ) -> DataFrame:
        """Join `rows` (the left side) to this table. See `salted_join` for the other arguments."""
        if self.fits:
            return rows.join(broadcast(self.table), self.keys, how)
        if rows.isStreaming:
            # Salting needs key counts, which cannot be computed in advance for a stream.
            return rows.join(self.table, self.keys, how)
        return salted_join(rows, self.table, self.keys, how, count_in)


class BucketedLookup:
    """A lookup table with one row per `key`, for repeated joins against successive batches.

    If it is too large to broadcast, it is written as a sorted, bucketed table. For a large batch
    only the batch side is then shuffled, and a small batch benefits from bucket pruning.
    """

    def __init__(self, df: DataFrame, key: str):
        self.key, self.whole = key, Lookup(df, [key])
        if not self.whole.fits:
            spark = df.sparkSession
            table_name = f"rollcall_lookup_{uuid4().hex}"
            num_buckets = max(
                get_shuffle_partitions(spark), ceil(self.whole.bytes / BYTES_PER_TASK)
            )
            writer = (
                self.whole.table.repartition(num_buckets, key)
                .write.bucketBy(num_buckets, key)
                .sortBy(key)
            )
            writer.saveAsTable(
                table_name, format="parquet", path=new_scratch_path(spark, "buckets")
            )
            # Bucketing requires a catalog table. After the drop, the DataFrame retains the bucket
            # spec and the data files remain.
            self.buckets = spark.table(table_name)
            spark.sql(f"DROP TABLE {table_name}")

    def narrowed_to(self, rows: DataFrame) -> Lookup:
        """Return the lookup filtered to the keys in `rows`, or in full if it can be broadcast."""
        if self.whole.fits:
            return self.whole
        keys_df = rows.select(self.key).distinct()
        if len(key_rows := keys_df.take(NAMED_KEYS + 1)) > NAMED_KEYS:
            return Lookup(self.buckets.join(keys_df, self.key, "left_semi"), [self.key])
        return Lookup(
            self.buckets.filter(col(self.key).isin([key for (key,) in key_rows])),
            [self.key],
        )


def _join_with_salt(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_count: Column | None,
) -> DataFrame:
    if salt_count is None:
        return rows.join(lookup_df, list(keys), how)
    salt_col = "_salt"
    while salt_col in map(str.lower, rows.columns):
        salt_col = f"_{salt_col}"
    salted_df = rows.withColumn(salt_col, _salt(rows, salt_count))
    # Equal join keys produce the same hash only if their data types match.
    dtypes = dict(rows.dtypes)
    cast_df = lookup_df.withColumns(
        {key: col(key).try_cast(dtypes[key]) for key in keys}
    )
    replicated_df = cast_df.withColumn(
        salt_col, explode(sequence(lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)


def _salt(rows: DataFrame, salt_count: Column) -> Column:
    """Return a deterministic salt that, unlike a random one, is stable across task retries.

    Hashing the column values spreads the rows of one partition. Including the partition id
    spreads identical rows from different partitions.
    """
    hashable_cols = [
        exactly(name) for name, dtype in rows.dtypes if not _UNHASHABLE.search(dtype)
    ]
    return pmod(xxhash64(*hashable_cols, spark_partition_id()), salt_count).cast("int")


def _salt_count_per_key(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the number of salt values for each key, or None if no key is skewed.

    Keys are counted in a fixed number of hash buckets, which keeps the shuffle small. Each split
    is at least four times the average bucket size, which limits the replicated rows to a quarter
    of the lookup table.
    """
    bucket = pmod(xxhash64(*keys), lit(_NUM_BUCKETS))
    large_bucket = when(
        col("count") > min(_MIN_SKEW_ROWS, ROWS_PER_TASK), struct("bucket", "count")
    )
    counts_df = rows.groupBy(bucket.alias("bucket")).count()
    total_rows, large_buckets = counts_df.agg(
        F.sum("count"), collect_list(large_bucket)
    ).first()

    rows_per_partition = max(
        _MIN_SKEW_ROWS, (total_rows or 0) / get_shuffle_partitions(rows.sparkSession)
    )
    split_size = max(
        min(ROWS_PER_TASK, rows_per_partition), 4 * (total_rows or 0) / _NUM_BUCKETS
    )
    salt_counts = {
        bucket_id: ceil(size / split_size)
        for bucket_id, size in large_buckets
        if size > split_size
    }
    if not salt_counts:
        return None
    salt_count_map = map_from_arrays(
        lit(list(salt_counts)), lit(list(salt_counts.values()))
    )
    return coalesce(salt_count_map[bucket.cast("int")], lit(1))
