"""Probabilistic record linkage of sign-ups, tolerant of typos and changed contact details.

Implements the Fellegi-Sunter model ("A Theory for Record Linkage", 1969): each field increases the
match weight when it agrees and decreases it when it does not. A fuzzy match on a text field gets
a partial weight. The model is trained and applied without comparing all pairs:

- The weights are estimated from value frequencies.
- The weights determine the match keys: sets of fields whose agreement alone implies a match.
- All records that agree on a match key match each other, so linking each to one hub record gives
  the same connected components as linking every pair would.
- Fuzzy candidate pairs are generated by `blocking` and then scored. Most of these pairs are
  non-matches, and are filtered out in the task that generates them.

Every version of an id is a separate record, so earlier emails and phones count too. An email that
thousands share, a guest username or a family phone is not enough for a match on its own.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from math import log2
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exists,
    explode,
    expr,
    greatest,
    inline,
    levenshtein,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    struct,
    substring_index,
    unix_seconds,
    when,
    xxhash64,
)

from rollcall.functions.columns import build_struct, evaluate_once
from rollcall.functions.text import (
    normalize_phone_number,
    trim_whitespace,
    null_if_empty,
)
from rollcall.models.blocking import (
    generate_candidate_pairs,
    edit_distance_blocking_keys,
    whole,
)
from rollcall.operators import skew
from rollcall.operators.components import connected_components
from rollcall.operators.people import assign_cluster_ids
from rollcall.operators.skew import salted_join, with_group_aggregates
from rollcall.sources.scratch import materialize, materialize_counted

_FUZZY_FIELDS = ("first_name", "last_name", "username", "email")
FIELDS = (*_FUZZY_FIELDS, "phone", "registered_date")

# High-cardinality fields: most values are unique to one record, so cannot agree with any other.
_SELECTIVE_FIELDS = ("username", "phone", "registered_date")

# Bounds on the m-probability, so that no field is assumed to always or never change.
_LEAST_STABLE, _MOST_STABLE = 0.5, 0.95

# Usernames rule out most non-matches, and emails are the most expensive to compare.
_COMPARISON_ORDER = ("username", "last_name", "first_name", "email")

# Longer strings are compared only once per pair, not in every block that the pair shares.
_LONG_TEXT_LENGTH = 256

_BITMAP_ROW_BYTES = 48


@dataclass(frozen=True)
class LinkModel:
    """Match weights in bits: the prior, and each field's agreement and disagreement weights."""

    prior: float
    agrees: Mapping[str, float]
    differs: Mapping[str, float]

    def match_keys(self, min_probability: float) -> list[tuple[str, ...]]:
        """Return the minimal field sets that imply a match even if all other fields differ."""
        threshold = _log2_odds(min_probability)
        keys: list[tuple[str, ...]] = []
        for size in range(1, len(FIELDS) + 1):
            for key in combinations(FIELDS, size):
                bits = sum(
                    (self.agrees if name in key else self.differs)[name]
                    for name in FIELDS
                )
                if self.prior + bits >= threshold and not any(
                    set(k) <= set(key) for k in keys
                ):
                    keys.append(key)
        return keys


def link_people(users: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Return one row per id with its `person_id`, `person_size` and top-scoring link, if any."""
    # Sort so that the choice of hub records does not depend on the partitioning.
    sorted_identities = normalize_identities(users).sortWithinPartitions("id", *FIELDS)
    identities = materialize(
        sorted_identities.withColumn("node", monotonically_increasing_id()), "ids"
    )
    links = materialize(
        score_links(identities, train_link_model(identities), min_probability), "links"
    )

    both_directions = array(
        build_struct(id="a", matched_id="b"), build_struct(id="b", matched_id="a")
    )
    link = struct("match_bits", "matched_id", "name_similarity", "agreeing_fields")
    best_links = (
        links.select("*", inline(both_directions))
        .groupBy("id")
        .agg(F.max(link).alias("link"))
    )
    components = (
        connected_components(links).select("node", "component").toDF("id", "group")
    )
    members = (
        identities.select("id")
        .distinct()
        .join(assign_cluster_ids(components), "id", "left")
        .join(best_links, "id", "left")
        .select("id", "cluster_id", "cluster_size", "link.*")
    )
    return members.select(
        "id",
        coalesce("cluster_id", "id").alias("person_id"),
        coalesce("cluster_size", lit(1)).alias("person_size"),
        "matched_id",
        (1 / (1 + F.pow(2.0, -col("match_bits")))).alias("match_probability"),
        "match_bits",
        "name_similarity",
        "agreeing_fields",
    )


def normalize_identities(users: DataFrame) -> DataFrame:
    """Return the normalized comparison fields for each distinct version of an id.

    Text is lowercased and trimmed, and timestamps are truncated to seconds. The result is
    range-partitioned in ascending order.
    """
    versions = users.select(
        "id",
        *(
            null_if_empty(lower(trim_whitespace(name))).alias(name)
            for name in _FUZZY_FIELDS
        ),
        normalize_phone_number().alias("phone"),
        unix_seconds("registered_date").alias("registered_date"),
    )
    return versions.repartitionByRange("id", *FIELDS).distinct()


def train_link_model(identities: DataFrame) -> LinkModel:
    """Estimate match weights from the output of `normalize_identities`, with no labelled pairs.

    A field's u-probability (agreement by chance) comes from its value distribution. Its
    m-probability (agreement for the same person) comes from records that agree on all the other
    fields. Identical records are counted once, so that heavy duplication cannot bias either.
    """
    rows = _compute_agreement_stats(identities).collect()
    by_value = {row.field: row for row in rows if row.alone}
    by_other_fields = {row.field: row for row in rows if not row.alone}

    agree_weights = dict.fromkeys(FIELDS, 0.0)
    disagree_weights = dict.fromkeys(FIELDS, 0.0)
    for name, value_stats in by_value.items():
        u_prob = (value_stats.equal_pairs + 1) / (
            _count_pairs(value_stats.profiles) + 2
        )
        match_stats = by_other_fields.get(name)
        unchanged, changed = (
            (match_stats.kept, match_stats.changed) if match_stats else (0, 0)
        )
        m_prob = min(
            max((unchanged + 1) / (unchanged + changed + 2), _LEAST_STABLE),
            _MOST_STABLE,
        )
        if m_prob > u_prob:
            agree_weights[name], disagree_weights[name] = log2(m_prob / u_prob), log2(
                (1 - m_prob) / (1 - u_prob)
            )

    match_count = sum(row.changed for row in by_other_fields.values())
    match_count += max((row.kept for row in by_other_fields.values()), default=0)
    profile_count = max((row.profiles for row in by_value.values()), default=0)
    return LinkModel(
        log2((match_count + 1) / (_count_pairs(profile_count) + 2)),
        agree_weights,
        disagree_weights,
    )


def score_links(
    identities: DataFrame, model: LinkModel, min_probability: float
) -> DataFrame:
    """Return scored links between ids `a` and `b`. `identities` must have a `node` column."""
    flagged = _flag_unique_values(identities)
    exact_pairs = _find_exact_match_pairs(
        _nullify_unique_values(flagged, _SELECTIVE_FIELDS), model, min_probability
    )
    fuzzy_pairs = _find_fuzzy_candidates(flagged, model, min_probability)
    pairs = materialize(exact_pairs.union(fuzzy_pairs).distinct(), "pairs")

    # Most records are in no pair, so filter them out before the joins to reduce the shuffle.
    records = identities.select("node", struct("id", *FIELDS).alias("record"))
    left, right = (
        _flag_nodes(records, pairs.select(side)).filter("marked").drop("marked")
        for side in "ab"
    )
    pairs = salted_join(pairs, right.toDF("b", "right"), ["b"], "inner")
    pairs = pairs.join(left.toDF("a", "left"), "a")
    pairs = pairs.filter(col("left.id") != col("right.id"))

    pairs = pairs.withColumn(
        "alike",
        evaluate_once(build_struct(**{name: _similarity(name) for name in FIELDS})),
    )
    similarities = col("alike")
    agreeing_fields = (when(similarities[name] == 1, name) for name in FIELDS)
    links = pairs.select(
        col("left.id").alias("a"),
        col("right.id").alias("b"),
        _match_weight(model, {name: similarities[name] for name in FIELDS}).alias(
            "match_bits"
        ),
        ((similarities["first_name"] + similarities["last_name"]) / 2).alias(
            "name_similarity"
        ),
        concat_ws(",", *agreeing_fields).alias("agreeing_fields"),
    )
    return links.filter(col("match_bits") >= _log2_odds(min_probability))


def _find_exact_match_pairs(
    identities: DataFrame, model: LinkModel, min_probability: float
) -> DataFrame:
    keys = array(
        *(_composite_key(key) for key in model.match_keys(min_probability))
    ).cast("array<bigint>")
    node_keys = (
        _hash_fields(identities, "node")
        .select("node", explode(keys))
        .toDF("a", "key")
        .dropna()
    )
    return (
        with_group_aggregates(node_keys, ["key"], b=F.min("a"))
        .filter("a > b")
        .select("a", "b")
    )


def _find_fuzzy_candidates(
    flagged: DataFrame, model: LinkModel, min_probability: float
) -> DataFrame:
    """Return the pairs that share a block and could reach the match threshold.

    Names are too common to seed a block, and an email's domain is not selective enough to use.
    """
    seed_keys = [
        whole(col("phone")),
        whole(col("registered_date")),
        edit_distance_blocking_keys(col("username")),
        edit_distance_blocking_keys(substring_index("email", "@", 1)),
    ]
    name_keys = [
        edit_distance_blocking_keys(col("last_name")),
        edit_distance_blocking_keys(col("first_name")),
    ]
    pairs = generate_candidate_pairs(
        _deduplicate_profiles(flagged), seed_keys + name_keys, seeds=len(seed_keys)
    )
    return pairs.filter(
        _can_reach_threshold(model, _log2_odds(min_probability))
    ).select("a", "b")


def _can_reach_threshold(model: LinkModel, threshold: float) -> Column:
    """Compare a pair field by field, short-circuiting once `threshold` is unreachable."""

    def build_predicate(known: dict[str, Column]) -> Column:
        remaining = [name for name in _COMPARISON_ORDER if name not in known]
        is_reachable = (
            _match_weight(model, known | dict.fromkeys(remaining, lit(1.0)))
            >= threshold
        )
        if not remaining:
            return is_reachable
        next_bound = array(_similarity_upper_bound(remaining[0]))
        return is_reachable & exists(
            next_bound, lambda bound: build_predicate(known | {remaining[0]: bound})
        )

    return build_predicate(
        {name: _similarity(name) for name in FIELDS if name not in _COMPARISON_ORDER}
    )


def _deduplicate_profiles(flagged: DataFrame) -> DataFrame:
    """Deduplicate records, keeping the lowest `node`, and null out values that cannot match."""
    has_unique_value = reduce(or_, (col(f"lone_{name}") for name in _SELECTIVE_FIELDS))
    exact_fields = [name for name in _SELECTIVE_FIELDS if name not in _FUZZY_FIELDS]
    unique_profiles = _nullify_unique_values(
        flagged.filter(has_unique_value), exact_fields
    )
    deduplicated = (
        flagged.filter(~has_unique_value)
        .groupBy(*FIELDS)
        .agg(F.min("node").alias("node"))
    )
    return materialize(unique_profiles.unionByName(deduplicated), "profiles")


def _flag_unique_values(identities: DataFrame) -> DataFrame:
    """Add a `lone_<field>` flag per selective field, true only if no other record has the value."""
    flagged = identities
    for name in _SELECTIVE_FIELDS:
        node_keys = identities.select(
            "node", _composite_key([name]).alias("key")
        ).dropna()
        duplicates = with_group_aggregates(node_keys, ["key"], size=count("*")).filter(
            "size > 1"
        )
        is_unique = col(name).isNotNull() & ~col("marked")
        flagged = _flag_nodes(flagged, duplicates.select("node")).withColumn(
            f"lone_{name}", is_unique
        )
    return flagged.drop("marked")


def _nullify_unique_values(flagged: DataFrame, fields: Sequence[str]) -> DataFrame:
    shared_values = {name: when(~col(f"lone_{name}"), col(name)) for name in fields}
    return flagged.withColumns(shared_values).select("node", *FIELDS)


def _flag_nodes(df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add a `marked` flag that is true for at least the given `nodes`, without shuffling `df`.

    The nodes are broadcast as a bitmap. If it exceeds the broadcast limit, every row is flagged.
    """
    word = shiftright("node", 6)
    bit = expr("shiftleft(1L, int(node & 63))")
    bitmap = (
        nodes.toDF("node").groupBy(word.alias("word")).agg(bit_or(bit).alias("bits"))
    )
    bitmap, word_count = materialize_counted(bitmap, "bitmap")
    if word_count * _BITMAP_ROW_BYTES > skew.BROADCAST_BYTES:
        return df.withColumn("marked", lit(True))
    df = df.join(broadcast(bitmap), word == col("word"), "left")
    in_bitmap = coalesce("bits", lit(0)).bitwiseAND(bit) != 0
    return df.withColumn("marked", in_bitmap).drop("word", "bits")


def _compute_agreement_stats(identities: DataFrame) -> DataFrame:
    """Return two rows of statistics per field: grouped by it `alone`, and by all other fields."""
    profiles = (
        _hash_fields(identities)
        .groupBy(*FIELDS)
        .agg((count("*") > 1).alias("repeated"))
    )
    groupings = [(name, alone) for name in FIELDS for alone in (True, False)]
    keys = (
        _composite_key([other for other in FIELDS if (other == name) == alone])
        for name, alone in groupings
    )
    labels = array(
        *(build_struct(field=lit(name), alone=lit(alone)) for name, alone in groupings)
    )
    size = col("size").cast("double")
    return (
        profiles.select("repeated", posexplode(array(*keys)).alias("kind", "key"))
        .filter(col("key").isNotNull())
        .groupBy("kind", "key")
        .agg(count("*").alias("size"), count_if("repeated").alias("repeated"))
        .groupBy("kind")
        .agg(
            F.sum(size).alias("profiles"),
            F.sum(size * (size - 1) / 2).alias("equal_pairs"),
            F.sum("repeated").alias("kept"),
            count_if(size > 1).alias("changed"),
        )
        .withColumns({part: labels[col("kind")][part] for part in ("field", "alone")})
    )


def _hash_fields(identities: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Replace each field with a 64-bit hash, so that composite keys are cheap to compute."""
    hashes = build_struct(**{name: _composite_key([name]) for name in FIELDS})
    return identities.select(
        *passthrough_cols, evaluate_once(hashes).alias("hashes")
    ).select(*passthrough_cols, "hashes.*")


def _composite_key(fields: Sequence[str]) -> Column:
    """Return a hash of the names and values of `fields`, or null if any value is null."""
    all_non_null = reduce(and_, (col(name).isNotNull() for name in fields))
    return when(all_non_null, xxhash64(xxhash64(lit(",".join(fields))), *fields))


def _similarity(name: str) -> Column:
    """Score from 0 to 1: by edit distance for fuzzy fields, else by equality. Null if missing."""
    left = col("left")[name]
    right = col("right")[name]
    if name not in _FUZZY_FIELDS:
        return (left == right).cast("double")
    length = greatest(F.length(left), F.length(right))
    return when(left == right, 1.0).when(
        left != right, 1 - levenshtein(left, right) / length
    )


def _similarity_upper_bound(name: str) -> Column:
    """Return a fuzzy field's `_similarity`, or a length-based upper bound for long strings."""
    left = F.length(col("left")[name])
    right = F.length(col("right")[name])
    length = greatest(left, right)
    length_bound = when(length > _LONG_TEXT_LENGTH, 1 - F.abs(left - right) / length)
    return length_bound.otherwise(_similarity(name))


def _match_weight(model: LinkModel, similarities: Mapping[str, Column]) -> Column:
    field_weights = (
        # Unrelated strings share some characters too, so partial weight starts at similarity 0.5.
        model.differs[name]
        + (model.agrees[name] - model.differs[name])
        * greatest(2 * similarities[name] - 1, lit(0.0))
        for name in FIELDS
    )
    return model.prior + sum(field_weights)


def _log2_odds(probability: float) -> float:
    return log2(probability / (1 - probability))


def _count_pairs(record_count: float) -> float:
    return record_count * (record_count - 1) / 2
