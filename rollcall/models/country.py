"""Predict a sign-up's country from its contact details.

A feature key (the `cue` column) hashes a combination of features, such as the postcode and phone
formats. The model stores the most frequent country for each key seen in training and how often
that prediction was correct. Each record gets the prediction of its highest-confidence key, so the
model degrades gracefully on missing or unseen values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    left,
    lit,
    posexplode,
    regexp_substr,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from rollcall.functions.columns import build_struct, evaluate_once
from rollcall.functions.text import email_domain, normalize_phone_number, shape
from rollcall.operators.skew import Lookup, salted_join
from rollcall.sources.scratch import materialize

CONTACT_FIELDS = ("first_name", "last_name", "email", "post_code", "phone")

# The final, empty feature set matches every record and falls back to the most frequent country.
_CUES = (
    ("post_shape", "phone_shape", "long_dialling_code"),
    ("post_shape", "phone_shape", "dialling_code"),
    ("post_shape", "phone_shape"),
    ("phone_shape", "dialling_code"),
    ("post_shape", "domain", "alphabet"),
    ("post_shape",),
    ("domain",),
    (),
)


def train_country_model(users: DataFrame) -> DataFrame:
    """Train the model, returning one row per `cue` with its `predicted_country` and `confidence`.

    Confidence is smoothed per feature set so that rare keys are not overconfident. If two rows
    with the same key agree on the country with probability p, a pseudocount of 1 / p - 1 is added
    to the key's row count. This is the predictive rule of a Dirichlet process.
    """
    country_counts = (
        _with_features(users)
        .select(posexplode(array(*_feature_keys())).alias("kind", "cue"), "country")
        .groupBy("kind", "cue", "country")
        .count()
    )
    count = col("count").cast("double")
    key_stats = country_counts.groupBy("kind", "cue").agg(
        F.min(build_struct(rank=-count, country="country"))["country"].alias(
            "predicted_country"
        ),
        F.max(count).alias("wins"),
        F.sum(count).alias("rows"),
        try_divide(F.sum(count * (count - 1)), F.sum(count) - 1).alias("agreeing"),
    )
    key_stats = materialize(key_stats, "cues")

    num_compared = F.sum(when(col("rows") > 1, col("rows")).otherwise(0))
    agreement_rate = (zeroifnull(F.sum("agreeing")) + 1) / (num_compared + 2)
    # Safe to broadcast: there is only one row per entry in `_CUES`.
    pseudocounts = broadcast(
        key_stats.groupBy("kind").agg((1 / agreement_rate - 1).alias("doubt"))
    )
    confidence = col("wins") / (col("rows") + col("doubt"))
    return key_stats.join(pseudocounts, "kind").select(
        "cue", "predicted_country", confidence.alias("confidence")
    )


def predict_countries(records: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_country` and `confidence`. A record's actual country is never used.

    Each distinct combination of feature values is scored once, so the records need only one join.
    """
    features_df = _with_features(records).withColumn("cues", array(*_feature_keys()))
    features_df = features_df.withColumn("look", xxhash64("cues"))
    distinct_features = features_df.select("look", "cues").distinct()
    lookup_keys = distinct_features.select("look", explode("cues").alias("cue"))
    candidates = salted_join(
        materialize(lookup_keys, "asked-cues"), model, ["cue"], "inner"
    )
    most_confident = F.max(struct("confidence", "predicted_country"))
    best_predictions = candidates.groupBy("look").agg(most_confident.alias("best"))
    predicted_df = Lookup(best_predictions, ["look"]).join(features_df)
    return predicted_df.select(
        *records.columns, "best.predicted_country", "best.confidence"
    )


def _with_features(records: DataFrame) -> DataFrame:
    non_ascii_char = regexp_substr(
        concat_ws("", "first_name", "last_name"), lit(r"\P{ASCII}")
    )
    features = build_struct(
        post_shape=shape("post_code"),
        phone_shape=shape("phone"),
        # Numbering plans differ in how many leading digits identify the region.
        dialling_code=left(normalize_phone_number(), lit(3)),
        long_dialling_code=left(normalize_phone_number(), lit(5)),
        domain=email_domain(),
        # Unicode scripts are allocated in blocks of about 128 code points.
        alphabet=shiftright(F.ascii(non_ascii_char), 7).cast("string"),
    )
    return records.withColumn("traits", evaluate_once(features))


def _feature_keys() -> list[Column]:
    return [
        xxhash64(
            lit(i), *(coalesce(f"traits.{feature}", lit("")) for feature in feature_set)
        )
        for i, feature_set in enumerate(_CUES)
    ]
