"""Near-duplicate detection using MinHash LSH buckets and star-shaped candidate edges.

1. Documents with identical shingle sets are deduplicated, with the smallest id as representative.
2. In each bucket, one hub is compared with the other members on their full shingle sets. This takes
   n - 1 edges for n members and resolves most buckets.
3. Two members may be similar even if neither matches the hub. Members of buckets that still span
   multiple components are therefore rebucketed by their rarest shingles (prefix filtering). Similar
   sets always share one of those (Xiao et al., "Efficient Similarity Joins for Near Duplicate
   Detection", 2008), while large buckets that only share boilerplate are split up.
4. The new buckets also get star edges, with more hubs in each round, until every pair is connected,
   rejected by verification or pruned by the size filter. Bucket sizes are never capped.

A link is missed only if its documents share no bucket. With the default bands, the false negative
rate is 5 in a million at a similarity of 0.8, and 6 in a billion at 0.85.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from rollcall.functions.columns import exactly, build_struct
from rollcall.llm.batches import (
    to_list_array,
    map_documents,
    sizes_to_offsets,
    with_arrow_column,
)
from rollcall.llm.minhash import compute_band_keys, shingle_sets, signatures
from rollcall.llm.staging import staged
from rollcall.operators.components import connected_components
from rollcall.operators.skew import Lookup, salted_join, with_group_aggregates
from rollcall.sources.scratch import materialize, materialize_counted

log = logging.getLogger(__name__)

# Multiplier applied to the number of hubs in an unresolved bucket in each subsequent round.
HUB_GROWTH_FACTOR = 16


class SimilarityConfig(NamedTuple):
    """Documents are linked if their shingle sets have a Jaccard similarity of at least `percent`."""

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    rows_per_band: int = 6

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `n_shingles`, `component_id` (the smallest connected id) and `kept` for each id.

    Null texts and texts without words are never linked. Rows with a null id are excluded. For
    duplicate ids, the text that sorts last is used. Other columns are ignored.
    """
    unique_docs = _deduplicate_by_id(docs.select("doc_id", "text")).filter(
        col("doc_id").isNotNull()
    )
    return _materialize_duplicate_groups(unique_docs, similarity)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per `kept` id, plus the rows with a null id, preserving all columns."""
    unique_docs = _deduplicate_by_id(docs)
    groups = _materialize_duplicate_groups(
        unique_docs.filter(col("doc_id").isNotNull()), similarity
    )
    dropped_ids = Lookup(groups.filter(~col("kept")).select("doc_id"), ["doc_id"])
    return dropped_ids.join(unique_docs, "left_anti").select(
        *map(exactly, docs.columns)
    )


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    counts = docs.filter(col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids = counts.filter("count > 1").select("doc_id")
    if duplicate_ids.isEmpty():
        return docs
    id_lookup = Lookup(duplicate_ids, ["doc_id"])
    max_text_row = max_by(struct("*"), struct("text")).alias("row")
    deduplicated = (
        id_lookup.join(docs, "left_semi")
        .groupBy("doc_id")
        .agg(max_text_row)
        .select("row.*")
    )
    return id_lookup.join(docs, "left_anti").unionByName(deduplicated)


def _materialize_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    return staged(
        docs.sparkSession,
        "near-duplicates",
        lambda: _compute_duplicate_groups(texts, similarity),
    )


def _compute_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    doc_signatures = materialize(_compute_signatures(docs, similarity), "signatures")
    # Identical shingle sets have identical buckets, so one representative per set is enough.
    representatives = doc_signatures.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), first("buckets").alias("buckets")
    )
    representatives = materialize(representatives, "distinct-sets")
    components = _assign_components(
        docs, representatives.select("doc_id", "buckets"), similarity
    )

    component_ids = with_group_aggregates(
        components, ["component"], component_id=F.min("doc_id")
    )
    fingerprint_components = representatives.join(
        component_ids, "doc_id", "left"
    ).select("fingerprint", coalesce("component_id", "doc_id").alias("component_id"))
    labelled = salted_join(
        doc_signatures.drop("buckets"), fingerprint_components, ["fingerprint"]
    )
    component = when(col("n_shingles") > 0, col("component_id")).otherwise(
        col("doc_id")
    )
    return labelled.select(
        "doc_id", "n_shingles", component.alias("component_id")
    ).withColumn("kept", col("doc_id") == col("component_id"))


def _assign_components(
    docs: DataFrame, doc_buckets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign a `component` to each `doc_id` that shares a bucket with another document."""
    memberships = doc_buckets.select("doc_id", explode("buckets").alias("bucket"))
    memberships = with_group_aggregates(
        memberships, ["bucket"], crowd=count("*")
    ).filter("crowd > 1")
    memberships = materialize(memberships, "shared-buckets")
    doc_shingles = materialize(
        _compute_shingle_sets(docs, memberships, similarity), "shingle-sets"
    )
    nodes = doc_shingles.select(
        "doc_id", "size", "popularity", col("doc_id").alias("component")
    )
    memberships = memberships.withColumn("shareable", lit(None).cast("bigint"))

    extra_hubs = 0
    while True:
        memberships, unresolved_count = materialize_counted(
            _choose_hubs(memberships, nodes, extra_hubs, similarity), "open-buckets"
        )
        if not unresolved_count:
            return nodes.select("doc_id", "component")
        edges, edge_count = materialize_counted(
            _build_star_edges(memberships, similarity), "star-edges"
        )
        log.info(
            "Confirming %d star edges among %d seats in buckets",
            edge_count,
            unresolved_count,
        )
        if edge_count:
            nodes = materialize(
                _merge_components(
                    nodes, _verify_edges(edges, doc_shingles, similarity)
                ),
                "members",
            )
        memberships = memberships.filter(~col("is_hub"))
        if not extra_hubs:
            memberships = materialize(
                _rebucket_by_rare_shingles(
                    memberships, nodes, doc_shingles, similarity
                ),
                "seats",
            )
        extra_hubs = HUB_GROWTH_FACTOR * (extra_hubs or 1)


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> dict[str, object]:
        doc_shingles = shingle_sets(batch["text"], similarity.shingle_words)
        sizes = np.array(list(map(len, doc_shingles)))
        n_bins = similarity.bands * similarity.rows_per_band
        band_keys = compute_band_keys(
            signatures(doc_shingles, n_bins), similarity.bands
        )
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": sizes,
            "fingerprint": [
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in doc_shingles
            ],
            "buckets": _to_hash_list_array(
                [row if size else row[:0] for row, size in zip(band_keys, sizes)]
            ),
        }

    schema = (
        "doc_id bigint, n_shingles bigint, fingerprint binary, buckets array<bigint>"
    )
    return map_documents(docs, hash_batch, schema)


def _compute_shingle_sets(
    docs: DataFrame, memberships: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute `shingles` for candidates. The source of many copies has the highest `popularity`."""
    candidates = Lookup(
        memberships.groupBy("doc_id").agg(F.sum("crowd").alias("popularity")),
        ["doc_id"],
    )
    doc_shingles = with_arrow_column(
        candidates.join(docs, "inner"),
        "shingles",
        lambda texts: _to_hash_list_array(
            shingle_sets(texts, similarity.shingle_words)
        ),
        "array<bigint>",
    )
    return doc_shingles.drop("text").withColumn(
        "size", F.size("shingles").cast("bigint")
    )


def _to_hash_list_array(hash_arrays: Sequence[np.ndarray]) -> pa.Array:
    return to_list_array(
        np.concatenate(hash_arrays).view(np.int64),
        sizes_to_offsets(list(map(len, hash_arrays))),
    )


def _choose_hubs(
    memberships: DataFrame,
    nodes: DataFrame,
    extra_hubs: int,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the bucket memberships that could still yield a new link, flagging hubs with `is_hub`.

    The most popular member of each bucket is a hub. About `extra_hubs` more are sampled from outside
    the largest component, since every missing link has an endpoint there. A document gets the same
    sampling value in all its buckets, so that they generate the same candidate edges.
    """
    members = memberships.select("bucket", "doc_id", "shareable").join(nodes, "doc_id")
    members = members.withColumn("shareable", coalesce("shareable", "size"))
    component_stats = members.groupBy("bucket", "component").agg(
        count("*").alias("seats"),
        F.max(struct("popularity", "doc_id")).alias("centre"),
        F.min("size").alias("least_size"),
        F.max("shareable").alias("most_shareable"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max(struct("seats", "component"))["component"].alias("largest"),
        (F.sum("seats") - F.max("seats")).alias("outsiders"),
        F.max("centre")["doc_id"].alias("centre"),
        F.min("least_size").alias("least_size"),
        F.max("most_shareable").alias("most_shareable"),
    )
    unresolved = salted_join(
        members, bucket_stats.filter("outsiders > 0"), ["bucket"], "inner", memberships
    )

    max_overlap = least("shareable", "most_shareable")
    candidates = unresolved.filter(
        similarity.is_reached(max_overlap, col("size"), col("least_size"))
    )
    sample_value = pmod(xxhash64("doc_id", lit(extra_hubs)), lit(2**32)) / 2**32
    is_sampled = (col("component") != col("largest")) & (
        sample_value * col("outsiders") < extra_hubs
    )
    is_hub = is_sampled | (col("doc_id") == col("centre"))
    return candidates.select(
        "bucket", "shareable", *nodes.columns, is_hub.alias("is_hub")
    )


def _build_star_edges(
    memberships: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build edges from each hub to potential matches from other components in its bucket."""
    hubs = memberships.filter("is_hub").select("bucket", struct("*").alias("hub"))
    max_overlap = least("shareable", "hub.shareable")
    edges = salted_join(memberships, hubs, ["bucket"], "inner").filter(
        (col("component") != col("hub.component"))
        & (~col("is_hub") | (col("hub.doc_id") < col("doc_id")))
        & similarity.is_reached(max_overlap, col("size"), col("hub.size"))
    )
    endpoints = edges.select("hub.doc_id", "doc_id", "hub.component", "component")
    return endpoints.toDF("hub", "spoke", "a", "b").distinct()


def _verify_edges(
    edges: DataFrame, doc_shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return components `a` and `b` for edges whose exact Jaccard similarity meets the threshold."""

    def compute_overlaps(pairs: pa.Array) -> pa.Array:
        left, right = (side.to_numpy(zero_copy_only=False) for side in pairs.flatten())
        sizes = [
            len(np.intersect1d(*pair, assume_unique=True)) for pair in zip(left, right)
        ]
        return pa.array(sizes, pa.int64())

    endpoint_ids = edges.select(
        explode(array("hub", "spoke")).alias("doc_id")
    ).distinct()
    required_shingles = Lookup(endpoint_ids, ["doc_id"]).join(doc_shingles, "left_semi")
    joined = edges
    for endpoint in ("hub", "spoke"):
        endpoint_shingles = required_shingles.select("doc_id", "shingles").toDF(
            endpoint, f"{endpoint}_set"
        )
        joined = salted_join(joined, endpoint_shingles, [endpoint], "inner", edges)
    scored = with_arrow_column(
        joined,
        "shared",
        compute_overlaps,
        "bigint",
        build_struct(a="hub_set", b="spoke_set"),
    )
    sizes = (F.size(name).cast("bigint") for name in ("hub_set", "spoke_set"))
    return scored.filter(similarity.is_reached(col("shared"), *sizes)).select("a", "b")


def _merge_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    component_mapping = (
        connected_components(edges)
        .select("node", "component")
        .toDF("component", "merged")
    )
    joined = salted_join(nodes, component_mapping, ["component"])
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def _rebucket_by_rare_shingles(
    memberships: DataFrame,
    nodes: DataFrame,
    doc_shingles: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Rebucket the members of unresolved buckets, using their rarest shingles as bucket keys.

    Given the rarest shingle two documents share, their overlap cannot exceed the number of shingles
    in either document that are at least as common. This upper bound is stored as `shareable`, and a
    membership is kept only if the bound can meet the similarity threshold.
    """

    def filter_multi_component_groups(df: DataFrame, key: str) -> DataFrame:
        component_bounds = {"lowest": F.min("component"), "highest": F.max("component")}
        with_stats = with_group_aggregates(
            df, [key], crowd=count("*"), **component_bounds
        )
        return with_stats.filter("lowest < highest")

    members = memberships.select("bucket", "doc_id").join(
        nodes.select("doc_id", "component"), "doc_id"
    )
    unresolved = filter_multi_component_groups(members, "bucket")
    unresolved_docs = Lookup(
        unresolved.select("doc_id", "component").distinct(), ["doc_id"]
    )

    postings = unresolved_docs.join(doc_shingles, "inner").select(
        "doc_id", "size", "component", explode("shingles").alias("bucket")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("crowd"), "bucket")
    ranked = filter_multi_component_groups(postings, "bucket").withColumn(
        "shareable", row_number().over(frequency_window).cast("bigint")
    )
    can_meet_threshold = similarity.is_reached(
        col("shareable"), col("size"), col("shareable")
    )
    return ranked.filter(can_meet_threshold).select("bucket", "doc_id", "shareable")
