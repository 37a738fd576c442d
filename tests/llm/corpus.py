"""Small test corpora. All text, credentials and personal data are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Column names used by the operators, for testing name collisions.
CLASHING_NAMES = (
    "words lines windows measured failures kept secrets personal_data token_ids round_trip "
    "n_tokens n_words n_shingles component_id component bucket anchor variant passages cleaned "
    "toxicity toxic label score votes start shard piece batch_id count _salt"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts from different seeds share no phrases."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "vas",
        "é",
        "or",
        "shi",
        "pe",
        "zu",
        "wy",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, duplicates, unusual whitespace, Unicode and very long texts."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "one"),
        (5, random_text(5, 80)),
        (5, random_text(5, 80)),
        (6, random_text(6, 70)),
        (6, random_text(66, 70)),
        (None, random_text(5, 80)),
        (None, None),
        (-7, "naïve\u00a0café 東京 \U0001f600\x00 it's\u2003 \u0085 x  \n\n y's \r\n"),
        (8, "x" * 300_000),
        (2**62, random_text(9, 40_000)),
    ]


def documents(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), DOCUMENT_SCHEMA).coalesce(3)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit("extra") for name in CLASHING_NAMES})
