"""Track the most frequent values (heavy hitters) in a stream with a fixed number of counters.

This is the mergeable form of the Misra-Gries summary (Agarwal et al., "Mergeable Summaries",
PODS 2012). With k counters, an estimate never overcounts and undercounts by at most 1 / (k + 1) of
the field's rows, regardless of row order or batching.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    desc,
    explode,
    lit,
    lower,
    row_number,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions.text import address, email_domain
from rollcall.sources.loads import Batch, SnapshotTable
from rollcall.streaming.runner import Progress, for_each_batch

# Each field also has a row with a null `field_value`, which holds its exact total.
COUNTER_SCHEMA = "field_name string, field_value string, weight bigint"


def start_frequent_values(
    events: DataFrame,
    summary: SnapshotTable,
    progress: Progress,
    num_counters: int = 500,
) -> StreamingQuery:
    """Track frequent emails, domains and usernames, ignoring case, with `num_counters` per field."""
    tracked_fields = {
        "email": address(),
        "domain": email_domain(),
        "username": lower("username"),
    }
    values = (
        events.select(*(column.alias(name) for name, column in tracked_fields.items()))
        .unpivot([], list(tracked_fields), "field_name", "field_value")
        .filter(col("field_value") != "")
    )

    def update_summary(batch_df: DataFrame, batch: Batch) -> None:
        summary.publish(
            _merge_batch_counts(summary.read_before(batch), batch_df, num_counters),
            batch,
        )

    return for_each_batch(values, update_summary, progress)


def get_frequent_values(summary: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Return the values whose estimated count is at least `min_share` of their field's rows.

    With the default settings, this includes every value above 1% and none below 0.75%.
    """
    total = F.max("weight").over(Window.partitionBy("field_name"))
    return summary.select(
        "field_name",
        "field_value",
        col("weight").alias("estimated_rows"),
        total.alias("total_rows"),
    ).filter(
        col("field_value").isNotNull()
        & (col("estimated_rows") >= min_share * col("total_rows"))
    )


def _merge_batch_counts(
    summary: DataFrame, values: DataFrame, num_counters: int
) -> DataFrame:
    """Merge a batch's exact counts into the summary, keeping up to `num_counters` values per field.

    The largest evicted weight is subtracted from each remaining counter.
    """
    with_totals = values.withColumn(
        "field_value", explode(array("field_value", lit(None)))
    )
    merged = (
        with_totals.withColumn("weight", lit(1))
        .unionByName(summary)
        .groupBy("field_name", "field_value")
        .agg(F.sum("weight").alias("weight"))
    )
    # Spark applies this rank limit within each task before shuffling by field.
    field_window = Window.partitionBy("field_name")
    rank = row_number().over(
        field_window.orderBy(desc("weight"), asc_nulls_first("field_value"))
    )
    first_evicted_rank = 1 + num_counters + 1
    top_values = merged.withColumn("place", rank).filter(
        col("place") <= first_evicted_rank
    )

    decrement = F.max(
        when(col("place") == first_evicted_rank, col("weight")).otherwise(0)
    ).over(field_window)
    weight = col("weight") - when(col("field_value").isNull(), 0).otherwise(decrement)
    return top_values.withColumn("weight", weight).filter(col("weight") > 0)
