"""Bounded, deterministic sampling for fitting models, pivots and dictionaries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_RANGE = 2**62


def bounded_sample(df: DataFrame, size: int, key: str) -> DataFrame:
    """Return up to `size` rows with the lowest hash of `key`, regardless of partitioning.

    Rows are prefiltered by a hash threshold, so only about twice `size` rows are shuffled in
    total, rather than `size` rows per task.
    """
    key_hash = pmod(xxhash64(key, lit("sample")), lit(_HASH_RANGE))
    fraction = min(1.0, (2 * size + 100) / max(df.count(), 1))
    return (
        df.filter(key_hash <= int(fraction * _HASH_RANGE)).orderBy(key_hash).limit(size)
    )
