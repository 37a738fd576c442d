"""Exact breakdowns of the landed table by week, country, gender and year of registration."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    datediff,
    grouping,
    inline,
    lit,
    percentile,
    when,
    year,
)

from rollcall.functions.columns import build_struct
from rollcall.functions.text import address
from rollcall.functions.times import utc_day, week_start

_DIMENSIONS = ("week_start", "country", "gender")


def weekly_subtotals(users: DataFrame) -> DataFrame:
    """Count rows, distinct ids and distinct people over the cube of week, country and gender.

    Most ids and people occur in a single cell at the finest grain, so their counts are additive.
    Only the others are expanded into all eight grouping sets for a distinct count.
    """
    members = inline(
        array(
            build_struct(is_id=lit(True), member="id"),
            build_struct(is_id=lit(False), member=address()),
        )
    )
    # A member has one row per cell here, so no window partition is larger than the report itself.
    in_multiple_cells = count("*").over(Window.partitionBy("member", "is_id")) > 1
    cells = (
        users.withColumn("week_start", week_start(utc_day("created_at")))
        .select(*_DIMENSIONS, members)
        .groupBy(*_DIMENSIONS, "is_id", "member")
        .count()
        .withColumn("member", when(in_multiple_cells, col("member")))
        .groupBy(*_DIMENSIONS, "is_id", "member")
        .agg(F.sum("count").alias("rows"), count("*").alias("members"))
    )

    grouped_by = concat_ws(
        ",", *(when(grouping(name) == 0, name) for name in _DIMENSIONS)
    )
    additive_count = F.sum(when(col("member").isNull(), col("members")).otherwise(0))
    grouping_sets = [
        [*names, "is_id"]
        for size in range(4)
        for names in combinations(_DIMENSIONS, size)
    ]
    totals = cells.groupingSets(grouping_sets, *_DIMENSIONS, "is_id").agg(
        grouped_by.alias("grouped_by"),
        F.sum("rows").alias("rows"),
        (additive_count + count_distinct("member")).alias("members"),
    )
    return totals.groupBy("grouped_by", *_DIMENSIONS).agg(
        F.max("rows").alias("row_count"),
        F.max(when(col("is_id"), col("members"))).alias("signups"),
        F.max(when(~col("is_id"), col("members"))).alias("people"),
    )


def summarize_cohorts(users: DataFrame) -> DataFrame:
    """Summarize row share and account age (days at `created_at`) by country and registration year.

    The exact median is computed from a histogram of ages, so its state is bounded by the number
    of distinct ages.
    """
    registered_day = utc_day("registered_date")
    age_counts = users.groupBy(
        "country",
        year(registered_day).alias("registered_year"),
        datediff(utc_day("created_at"), registered_day).alias("age_days"),
    ).count()
    cohorts = age_counts.groupBy("country", "registered_year").agg(
        F.sum("count").alias("row_count"),
        percentile("age_days", 0.5, col("count")).alias("median_age_days"),
        F.max("age_days").alias("max_age_days"),
    )
    country_share = col("row_count") / F.sum("row_count").over(
        Window.partitionBy("country")
    )
    return cohorts.select(
        "country",
        "registered_year",
        "row_count",
        country_share.alias("country_share"),
        "median_age_days",
        "max_age_days",
    )
