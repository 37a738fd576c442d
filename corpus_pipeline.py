"""Pipeline that turns raw documents into a training batch plan."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.llm import stages

STAGES = [
    ("toxicity", stages.filter_toxic),
    ("near_dedup", stages.keep_one_of_each_group),
    ("substring_dedup", stages.cut_repeated_passages),
    ("pii", stages.mask_personal_data),
    ("packing", stages.pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages in order to the `documents` table in `sf_dir`."""
    return stages.run_stages(spark, sf_dir, STAGES)
