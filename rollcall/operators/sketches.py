"""Sketches for approximate distinct counts, percentiles and set membership."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from rollcall.functions.columns import build_struct
from rollcall.functions.text import address
from rollcall.functions.times import millis_between, utc_day, week_start

PEOPLE_SKETCH_SCHEMA = "day date, country string, row_count bigint, sketch binary"
BLOOM_FILTER_SCHEMA = "word bigint, bits bigint, words bigint"

# 2^13 registers: about 8 KB per sketch and a standard error near 1%.
_REGISTER_BITS = 13

# Five ids per 64-bit word and five bits per id give a false positive rate of about 0.8%.
_IDS_PER_WORD = 5
_BITS_PER_ID = 5


def build_people_sketches(users: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of distinct people per day and country."""
    # Hash first so that the empty address is counted; the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64(address()), _REGISTER_BITS)
    grouped = users.groupBy(utc_day("created_at").alias("day"), "country")
    return grouped.agg(count("*").alias("row_count"), sketch.alias("sketch"))


def estimate_people(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and overall distinct people per country (null for all countries)."""
    periods = array(
        build_struct(grain=lit("day"), period_start="day"),
        build_struct(grain=lit("week"), period_start=week_start("day")),
        build_struct(grain=lit("all"), period_start=lit(None).cast("date")),
    )
    row_count = F.sum("row_count")
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches.select("*", inline(periods))
        .withColumn("country", explode(array("country", lit(None))))
        .groupBy("grain", "period_start", "country")
        .agg(row_count.alias("row_count"), least(estimate, row_count).alias("people"))
    )


def estimate_arrival_delays(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate daily producer-to-consumer latency percentiles within `1 / accuracy` rank error."""
    delays = events.filter(col("created_at").isNotNull()).select(
        utc_day("arrived_at").alias("arrival_day"),
        millis_between("created_at", "arrived_at").alias("delay"),
    )
    percentiles = (50, 95, 99)
    quantiles = percentile_approx(
        "delay", [percentile / 100 for percentile in percentiles], accuracy
    )
    return delays.groupBy("arrival_day").agg(
        count("*").alias("row_count"),
        F.min("delay").alias("min_ms"),
        *(
            quantiles[index].alias(f"p{percentile}_ms")
            for index, percentile in enumerate(percentiles)
        ),
        F.max("delay").alias("max_ms"),
    )


def id_filter(users: DataFrame) -> DataFrame:
    """Build a Bloom filter of ids as a table of 64-bit words, using under 4 bytes per input row.

    All the bits of an id are in one word, so building the filter is an aggregation and probing it
    is a join. The whole filter never has to fit on a single machine.
    """
    num_words = users.count() // _IDS_PER_WORD + 1
    bloom_filter = users.groupBy(_bloom_word_index(num_words).alias("word")).agg(
        bit_or(_bloom_bit_mask()).alias("bits")
    )
    return bloom_filter.withColumn("words", lit(num_words).cast("bigint"))


def probe_bloom_filter(events: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return each distinct non-empty id with `maybe_landed`, which has no false negatives."""
    first_row = bloom_filter.select("words").first()
    ids = events.filter(col("id") != "").select("id").distinct()
    all_bits_set = (
        col("bits").bitwiseAND(_bloom_bit_mask()).eqNullSafe(_bloom_bit_mask())
    )
    return (
        ids.withColumn("word", _bloom_word_index(first_row.words if first_row else 1))
        .join(bloom_filter.select("word", "bits"), "word", "left")
        .select("id", all_bits_set.alias("maybe_landed"))
    )


def _bloom_word_index(num_words: int) -> Column:
    return pmod(xxhash64("id"), lit(num_words))


def _bloom_bit_mask() -> Column:
    """Build an id's bit mask, using six bits of a second hash for each position in the word."""
    positions = (
        f"shiftright(xxhash64(id, 1), {6 * index}) & 63"
        for index in range(_BITS_PER_ID)
    )
    return expr(" | ".join(f"shiftleft(1L, int({position}))" for position in positions))
