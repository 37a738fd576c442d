"""Detect valid but inconsistently written contact fields, country names and email domains."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    flatten,
    left,
    length,
    levenshtein,
    lit,
    lower,
    monotonically_increasing_id,
    reverse,
    sequence,
    shiftright,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from rollcall.functions.columns import build_struct
from rollcall.functions.text import normalize_nfc, email_domain, shape, trim_whitespace
from rollcall.operators.skew import Lookup, salted_join, with_group_aggregates
from rollcall.sources.scratch import materialize

# Prefixes are hashed in chunks of this many characters to avoid rescanning long text per prefix.
_STRIDE = 128


def profile_contact_formats(
    users_df: DataFrame, fields: Sequence[str] = ("post_code", "phone")
) -> DataFrame:
    """Return each format's count and share per country and field, flagging the most common.

    Free text has nearly as many formats as values, so a country with very many is salted.
    """
    counts_df = (
        users_df.select("country", *(shape(name).alias(name) for name in fields))
        .unpivot("country", list(fields), "field_name", "shape")
        .groupBy("country", "field_name", "shape")
        .agg(count("*").alias("row_count"))
    )
    # A struct keeps the grouping key non-null even when the country is null.
    keyed_df = materialize(counts_df, "shapes").withColumn(
        "peers", struct("country", "field_name")
    )
    top_format = F.min(when(col("shape") != "", _frequency_order("shape")))
    return with_group_aggregates(
        keyed_df, ["peers"], total=F.sum("row_count"), usual=top_format
    ).select(
        *counts_df.columns,
        (col("row_count") / col("total")).alias("row_share"),
        coalesce(col("shape") == col("usual.value"), lit(False)).alias("is_usual"),
    )


def map_country_variants(users_df: DataFrame) -> DataFrame:
    """Map each country name to its most common variant, ignoring case, padding and Unicode form."""
    variants_df = users_df.groupBy("country").agg(count("*").alias("row_count"))
    country_window = Window.partitionBy("folded")
    return variants_df.withColumn(
        "folded", lower(normalize_nfc(trim_whitespace("country")))
    ).select(
        "country",
        "row_count",
        F.min(_frequency_order("country"))
        .over(country_window)["value"]
        .alias("canonical"),
        F.sum("row_count").over(country_window).alias("group_rows"),
    )


def find_domain_typos(users_df: DataFrame, min_ratio: int = 20) -> DataFrame:
    """Find email domains at edit distance 1 from a domain at least `min_ratio` times as frequent.

    Blocking on wildcard keys avoids an all-pairs comparison. Each key either replaces one
    character with a wildcard or inserts a wildcard. Distinct domains share a key if and only if
    they are one edit apart, so only the most frequent domain per key is needed. The keys are
    shuffled as hashes, so each candidate is verified against the actual strings.
    """
    if min_ratio <= 1:
        raise ValueError(
            "The ratio must exceed 1, or every domain would correct itself"
        )
    counts_df = users_df.groupBy(email_domain().alias("email_domain")).agg(
        count("*").alias("row_count")
    )
    # `number` is a surrogate key that preserves the domains' code point order.
    derived_cols = {
        "length": length("email_domain"),
        "number": monotonically_increasing_id(),
    }
    sorted_df = counts_df.dropna().orderBy("email_domain")
    indexed_df = materialize(sorted_df.withColumns(derived_cols), "domains")

    # Prune most domains using the min and max row counts among domains of similar length.
    length_window = Window.orderBy("length").rangeBetween(-1, 1)
    count_bounds_df = indexed_df.groupBy("length").agg(
        F.min(F.min("row_count")).over(length_window).alias("fewest"),
        F.max(F.max("row_count")).over(length_window).alias("most"),
    )
    domains_df = Lookup(count_bounds_df, ["length"]).join(indexed_df)
    rare_df = _build_wildcard_keys(
        domains_df.filter(col("most") >= min_ratio * col("row_count"))
    )
    common_df = _build_wildcard_keys(
        domains_df.filter(col("row_count") >= min_ratio * col("fewest"))
    )

    top_domains_df = common_df.groupBy("template").agg(
        F.min(_frequency_order("number")).alias("best")
    )
    candidates_df = (
        rare_df.join(top_domains_df, "template")
        .filter(-col("best.rank") >= min_ratio * col("row_count"))
        .select("number", col("best.value").alias("leader"))
    )
    candidates_df = materialize(candidates_df.distinct(), "suggestions")
    suggestions_df = indexed_df.select("number", _frequency_order("email_domain")).toDF(
        "leader", "best"
    )
    best_match = F.min("best")
    return (
        salted_join(candidates_df, suggestions_df, ["leader"], "inner")
        .join(indexed_df, "number")
        .filter(levenshtein("email_domain", "best.value", 1) == 1)
        .groupBy("email_domain", "row_count")
        .agg(
            best_match["value"].alias("suggested_domain"),
            (-best_match["rank"]).alias("suggested_rows"),
        )
    )


def _frequency_order(col_name: str) -> Column:
    """Return a sort key that orders by descending row count, breaking ties by code point."""
    return build_struct(rank=-col("row_count"), value=col_name)


def _build_wildcard_keys(domains_df: DataFrame) -> DataFrame:
    """Explode each domain into its hashed wildcard keys.

    Even steps insert a wildcard, and odd steps replace a character with one.
    """
    step = col("step")
    domain = col("email_domain")
    hashed_df = domains_df.withColumns(
        {
            "before": _prefix_hashes(domain),
            "after": reverse(_prefix_hashes(reverse(domain))),
        }
    )
    wildcard_key = xxhash64(
        col("before")[shiftright(step, 1)], col("after")[shiftright(step + 1, 1)]
    )
    exploded_df = hashed_df.withColumn(
        "step", explode(sequence(lit(0), 2 * col("length")))
    )
    return exploded_df.select("number", "row_count", wildcard_key.alias("template"))


def _prefix_hashes(text: Column) -> Column:
    """Return an array with the hash of every prefix, from the empty string to the full text."""

    def build_chunk(start: Column) -> Column:
        chunk_text = substr(text, start + 1, lit(_STRIDE - 1))
        return build_struct(so_far=xxhash64(left(text, start)), piece=chunk_text)

    def hash_chunk_prefixes(chunk: Column) -> Column:
        prefix_hash = chunk["so_far"]
        chunk_text = chunk["piece"]
        lengths = sequence(lit(0), length(chunk_text))
        return transform(lengths, lambda n: xxhash64(prefix_hash, left(chunk_text, n)))

    chunks = transform(sequence(lit(0), length(text), lit(_STRIDE)), build_chunk)
    return flatten(transform(chunks, hash_chunk_prefixes))
