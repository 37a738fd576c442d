"""Anomaly scoring for records that pass validation but look corrupt or incorrectly parsed.

Each field is reduced to a pattern, such as its mix of letters, digits and punctuation. The model
holds the pattern frequencies of the landed table. A record's score is the surprisal of its
patterns, in bits, above a threshold that allows for uncommon but normal values.
"""

from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    col,
    collect_list,
    concat,
    count,
    datediff,
    explode,
    floor,
    inline,
    length,
    lit,
    log2,
    lower,
    octet_length,
    regexp_replace,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from rollcall.functions.columns import build_struct, evaluate_once
from rollcall.functions.text import shape, trim_whitespace
from rollcall.functions.times import utc_day
from rollcall.operators.skew import Lookup
from rollcall.schemas import USER_FIELDS

# Each check measures how rare a field's pattern is among the rows that share a context. A postcode
# or phone can have a format that is common globally but wrong for its country.
_CHECKS = [(name, ()) for name in USER_FIELDS]
_CHECKS += [("post_code", ("nation",)), ("phone", ("nation",))]

# A pattern that occurs in at least one row in 2^7 is considered normal.
_SURPRISAL_THRESHOLD_BITS = 7

# Common string representations of a missing value.
_NULL_PLACEHOLDERS = ("None", "null", "NULL", "NaN", "undefined")

_DAYS_PER_DECADE = 3652.5


def train_anomaly_model(users: DataFrame) -> DataFrame:
    """Build the frequency model: the number of `rows` for each `pattern` and each context."""
    feature_sets = {
        features
        for name, context in _CHECKS
        for features in (context, (*context, name))
    }
    keys = explode(
        array(*(_pattern_key(*features) for features in sorted(feature_sets)))
    )
    patterns = _with_patterns(users).select(keys.alias("pattern"))
    return patterns.groupBy("pattern").agg(count("*").alias("rows"))


def score_anomalies(
    records: DataFrame, model: DataFrame, threshold_bits: float = 2
) -> DataFrame:
    """Add `odd_score`, its contributing `odd_fields`, and `is_odd` (score >= `threshold_bits`).

    Most records have the same patterns as many others, so each combination is scored only once.
    """
    with_patterns = _with_patterns(records)
    scores = _score_pattern_combinations(
        with_patterns.select("patterns").distinct(), Lookup(model, ["pattern"])
    )
    scored = (
        Lookup(scores, ["patterns"])
        .join(with_patterns)
        .fillna({"odd_score": 0.0, "odd_fields": ""})
    )
    is_anomaly = (col("odd_score") >= threshold_bits).alias("is_odd")
    return scored.select(*records.columns, "odd_score", "odd_fields", is_anomaly)


def _score_pattern_combinations(combinations: DataFrame, counts: Lookup) -> DataFrame:
    checks = [
        build_struct(
            field=lit(name),
            pattern=_pattern_key(*context),
            own=_pattern_key(*context, name),
        )
        for name, context in _CHECKS
    ]
    context_counts = counts.join(
        combinations.select("patterns", inline(array(*checks)))
    )
    field_checks = context_counts.select("patterns", "field", "rows", "own")
    pattern_counts = counts.join(
        field_checks.withColumnsRenamed({"rows": "among", "own": "pattern"})
    )
    surprisal = log2((zeroifnull("among") + 1) / (zeroifnull("rows") + 1))
    ordered_fields = array_intersect(lit(list(USER_FIELDS)), collect_list("field"))
    return (
        pattern_counts.filter(surprisal > _SURPRISAL_THRESHOLD_BITS)
        .groupBy("patterns", "field")
        .agg(F.max(surprisal - _SURPRISAL_THRESHOLD_BITS).alias("excess"))
        .groupBy("patterns")
        .agg(
            F.sum("excess").alias("odd_score"),
            array_join(ordered_fields, ",").alias("odd_fields"),
        )
    )


def _with_patterns(records: DataFrame) -> DataFrame:
    age_days = datediff(utc_day("created_at"), utc_day("registered_date"))
    patterns = build_struct(
        id=_text_pattern("id"),
        first_name=_text_pattern("first_name", mark_digits=True),
        last_name=_text_pattern("last_name", mark_digits=True),
        gender="gender",
        email=_text_pattern("email"),
        username=_text_pattern("username"),
        country="country",
        post_code=shape("post_code"),
        phone=shape("phone"),
        picture_url=_text_pattern("picture_url"),
        registered_date=floor(age_days / _DAYS_PER_DECADE),
        created_at=col("created_at").isNull(),
        nation=lower(trim_whitespace("country")),
    )
    return records.withColumn("patterns", evaluate_once(patterns))


def _pattern_key(*features: str) -> Column:
    """Hash the given patterns to a 64-bit key, so that long values do not inflate the model."""
    return xxhash64(
        lit(",".join(features)), *(f"patterns.{feature}" for feature in features)
    )


def _text_pattern(name: str, mark_digits: bool = False) -> Column:
    """Reduce a string to its length bucket and the characters that are not Unicode letters.

    Digits are masked as 9 if `mark_digits` is set, and removed otherwise.
    """
    non_letters = translate(
        name, digits + ascii_letters, "9" * len(digits) if mark_digits else ""
    )
    is_ascii = octet_length(name) == length(name)
    non_letters = when(is_ascii, non_letters).otherwise(
        regexp_replace(non_letters, r"[\p{L}\p{M}]+", "")
    )
    length_bucket = floor(log2(length(name) + 1)).cast("string")
    pattern = concat(length_bucket, lit(":"), non_letters)
    return when(col(name).isin(*_NULL_PLACEHOLDERS), col(name)).otherwise(pattern)
