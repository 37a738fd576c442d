"""Exact top-k inner product search using a pivot-distance index.

Vectors are keyed by their nearest pivot and their distance to it, then range-partitioned into
shards (Jagadish et al., "iDistance", 2005). A contiguous key range is an annulus around the pivot.
The triangle inequality gives a lower bound, `gap`, on the distance from a query to an annulus, so
no vector in that annulus scores more than (|q|^2 + |x|^2 - gap^2) / 2.

A query is routed only to shards that could reach its k-th best score on a sample, and each shard is
replicated once per block of queries routed to it. Within a shard, a query scans annuli in
descending order of upper bound and stops when none can reach its k-th best score. The sample and
the pivots affect only how much is pruned, never the results. Unclustered vectors allow little
pruning, so the search then costs as much as a brute-force block matrix multiplication.
"""

from collections.abc import Iterator
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from rollcall.llm.sampling import bounded_sample
from rollcall.llm.staging import staged
from rollcall.operators.skew import Lookup
from rollcall.sources.scratch import materialize, materialize_counted

# Limits on the sample used to fit the pivots, in vectors and in total elements.
SAMPLE_VECTORS = 8192
MAX_SAMPLE_ELEMENTS = 2**20
MAX_PIVOTS = 512

# Approximate element counts for a shard and a query block. Each task holds one of each.
SHARD_NUMBERS = 2**21
BLOCK_NUMBERS = 2**19
ANNULUS_VECTORS = 256

# Scores are clamped to [-MAX_SCORE, MAX_SCORE].
MAX_SCORE = 2**63 - 2

_QUERY_BATCH_SIZE = 512
_NO_SCORE = -MAX_SCORE - 1


def quantise(vector: Column, scale: int = 1024) -> Column:
    """Return floor(scale * x) per component, or null if any is null or does not fit in 64 bits."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    is_valid = forall(scaled, lambda x: F.abs(x) < 2.0**63)
    return when(is_valid, transform(scaled, lambda x: floor(x)))


class _RoutingTable(NamedTuple):
    """Query routing metadata. Its size is bounded by MAX_PIVOTS and MAX_SAMPLE_ELEMENTS."""

    pivots: np.ndarray
    cells: dict[str, np.ndarray]
    sample_ids: np.ndarray
    sample: np.ndarray


class PivotIndex:
    """An index of rows (`vec_id`, `vector`) whose vectors are arrays of integers.

    Indexed rows and queries follow the same rules. A row is dropped if its id, its vector or any
    component is null. Rows are deduplicated by id, keeping the greatest vector. Short vectors are
    zero-padded, and scores are exact up to `MAX_SCORE`. Other columns are ignored, and empty input
    returns no results.
    """

    def __init__(self, vectors: DataFrame):
        self.spark = vectors.sparkSession
        valid_df, count = materialize_counted(
            _get_valid_vectors(vectors, "vec_id"), "vectors"
        )
        self.width = valid_df.agg(F.max(size("vector"))).first()[0] or 1

        sample_size = max(1, min(SAMPLE_VECTORS, MAX_SAMPLE_ELEMENTS // self.width))
        sample_table = bounded_sample(valid_df, sample_size, "vec_id").toArrow()
        sample = _to_matrix(sample_table["vector"].combine_chunks(), self.width)
        pivots = _fit_pivots(
            sample.astype(float), min(MAX_PIVOTS, isqrt(count) // 2 + 1)
        )

        num_shards = max(
            ceil(count * self.width / SHARD_NUMBERS), min(len(pivots), 8), 1
        )
        self.entries = staged(
            self.spark,
            "pivot-index",
            lambda: _assign_shards(valid_df, pivots, num_shards),
        )
        cells_df = self.entries.groupBy("pivot").agg(
            F.min("distance").alias("inner"),
            F.max("distance").alias("outer"),
            F.max("square").alias("square"),
            F.min("shard").alias("first_shard"),
            F.max("shard").alias("last_shard"),
        )
        cells_table = cells_df.toArrow()
        cells = {name: cells_table[name].to_numpy() for name in cells_df.columns}
        self._directory = _RoutingTable(
            pivots, cells, sample_table["vec_id"].to_numpy(), sample
        )

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return the top `k` matches per (`query_id`, `vector`) as query_id, rank, vec_id, score.

        Ties go to the smaller id. A row with the same id as the query is excluded.
        """
        query_blocks, shard_replicas = self.deal_blocks(self.route(queries, k))
        pivots = self._directory.pivots

        def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
            return _search_shard(query_block, shard, pivots, k)

        cogrouped = query_blocks.groupBy("shard", "block").cogroup(
            shard_replicas.groupBy("shard", "block")
        )
        candidates = cogrouped.applyInArrow(
            search_shard, "query_id bigint, vec_id bigint, score bigint"
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = candidates.withColumn("rank", row_number().over(rank_window))
        return ranked.filter(col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def route(self, queries: DataFrame, k: int) -> DataFrame:
        """Return a row per query and target `shard`, with a lower bound `floor` on its k-th score."""
        routing_broadcast = self.spark.sparkContext.broadcast(tuple(self._directory))

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for offset in range(0, len(batch), _QUERY_BATCH_SIZE):
                    chunk = batch.slice(offset, _QUERY_BATCH_SIZE)
                    yield _route_queries(
                        chunk, _RoutingTable(*routing_broadcast.value), k
                    )

        routed = _get_valid_vectors(queries, "query_id").mapInArrow(
            route_batches,
            "query_id bigint, vector array<bigint>, floor bigint, shards array<int>",
        )
        return (
            materialize(routed, "routes")
            .withColumn("shard", explode("shards"))
            .drop("shards")
        )

    def deal_blocks(self, routed_queries: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Hash each query to a `block` of its shard, and replicate the shard's entries per block."""
        num_blocks = F.ceil(F.count("*") * self.width / BLOCK_NUMBERS).alias("blocks")
        block_counts = Lookup(
            routed_queries.groupBy("shard").agg(num_blocks), ["shard"]
        )
        block_id = pmod(xxhash64("query_id"), col("blocks"))
        all_blocks = explode(sequence(lit(0), col("blocks") - 1))
        return (
            block_counts.join(routed_queries, "inner")
            .withColumn("block", block_id)
            .drop("blocks"),
            block_counts.join(self.entries, "inner")
            .withColumn("block", all_blocks)
            .drop("blocks"),
        )


def _get_valid_vectors(rows: DataFrame, key: str) -> DataFrame:
    typed_df = rows.select(col(key).cast("bigint"), col("vector").cast("array<bigint>"))
    valid_df = typed_df.filter(col(key).isNotNull() & forall("vector", isnotnull))
    return valid_df.groupBy(key).agg(F.max("vector").alias("vector"))


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=1)


def _euclidean_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (
        _squared_norms(vectors)[:, None]
        + _squared_norms(pivots)
        - 2 * (vectors.astype(float) @ pivots.T)
    )
    return np.sqrt(np.maximum(squared, 0))


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products. Floats are much faster, and exact for sums below 2**53."""
    query_sq_norms = _squared_norms(queries)
    vector_sq_norms = _squared_norms(vectors)
    if query_sq_norms.max(initial=0) * vector_sq_norms.max(initial=0) < 2.0**104:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    scores = queries @ vectors.T
    may_overflow = np.outer(query_sq_norms, vector_sq_norms) >= 2.0**124
    for row, column in np.argwhere(may_overflow):
        exact = queries[row].astype(object) @ vectors[column].astype(object)
        scores[row, column] = max(-MAX_SCORE, min(exact, MAX_SCORE))
    return scores


def _score_upper_bounds(
    queries: np.ndarray, pivots: np.ndarray, annuli: dict[str, np.ndarray]
) -> np.ndarray:
    """Return a score upper bound for each query and annulus, allowing for rounding error."""
    pivot_ids, annulus_to_pivot = np.unique(annuli["pivot"], return_inverse=True)
    pivot_dist = _euclidean_distances(queries, pivots[pivot_ids])[:, annulus_to_pivot]
    gap = np.maximum(
        np.maximum(pivot_dist - annuli["outer"], annuli["inner"] - pivot_dist), 0
    )
    sq_norm_sums = _squared_norms(queries)[:, None] + annuli["square"]
    tolerance = 1e-6 * (sq_norm_sums + pivot_dist**2 + annuli["outer"] ** 2)
    return np.maximum((sq_norm_sums - gap**2) / 2 + tolerance, -MAX_SCORE)


def _fit_pivots(sample: np.ndarray, num_pivots: int, iterations: int = 8) -> np.ndarray:
    """Fit pivots with a few k-means iterations, initialized from the first rows of the sample."""
    pivots = sample[:num_pivots].copy()
    for _ in range(iterations if len(sample) else 0):
        nearest = _euclidean_distances(sample, pivots).argmin(axis=1)
        for pivot in np.unique(nearest):
            pivots[pivot] = sample[nearest == pivot].mean(axis=0)
    return pivots


def _assign_shards(
    vectors: DataFrame, pivots: np.ndarray, num_shards: int
) -> DataFrame:
    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _to_matrix(batch["vector"], pivots.shape[1])
            distances = _euclidean_distances(matrix, pivots)
            keys = [
                distances.argmin(axis=1),
                distances.min(axis=1),
                _squared_norms(matrix),
            ]
            names = [*batch.schema.names, "pivot", "distance", "square"]
            yield pa.record_batch([*batch.columns, *keys], names)

    schema = "vec_id bigint, vector array<bigint>, pivot bigint, distance double, square double"
    keyed = materialize(vectors.mapInArrow(add_keys, schema), "keyed-vectors")
    # Include the id in the partition key so that duplicate vectors can spread across shards.
    partitioned = keyed.repartitionByRange(num_shards, "pivot", "distance", "vec_id")
    return partitioned.withColumn("shard", spark_partition_id())


def _route_queries(
    batch: pa.RecordBatch, routing_table: _RoutingTable, k: int
) -> pa.RecordBatch:
    queries = _to_matrix(batch["vector"], routing_table.pivots.shape[1])
    scores = _inner_products(queries, routing_table.sample)
    scores[batch["query_id"].to_numpy()[:, None] == routing_table.sample_ids] = (
        _NO_SCORE
    )
    lower_bounds = np.full(len(queries), _NO_SCORE)
    if len(routing_table.sample) >= k:
        lower_bounds = np.partition(scores, -k, axis=1)[:, -k]

    cells = routing_table.cells
    shard_ranges = [
        range(*endpoints)
        for endpoints in zip(cells["first_shard"], cells["last_shard"] + 1)
    ]
    is_candidate = (
        _score_upper_bounds(queries, routing_table.pivots, cells)
        >= lower_bounds[:, None]
    )
    shards = [
        sorted(set().union(*(shard_ranges[i] for i in np.flatnonzero(row))))
        for row in is_candidate
    ]
    with_bounds = batch.append_column("floor", pa.array(lower_bounds))
    return with_bounds.append_column("shards", pa.array(shards, pa.list_(pa.int32())))


def _search_shard(
    queries: pa.Table, entries: pa.Table, pivots: np.ndarray, k: int
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(entries):
        shard = _Shard(entries, pivots)
        results += [
            shard.search(batch, k) for batch in queries.to_batches(_QUERY_BATCH_SIZE)
        ]
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


class _Shard:
    """The entries of one shard, sorted by key and split into annuli."""

    def __init__(self, entries: pa.Table, pivots: np.ndarray):
        entries = entries.sort_by([("pivot", "ascending"), ("distance", "ascending")])
        pivot = entries["pivot"].to_numpy()
        distance = entries["distance"].to_numpy()
        offset_in_cell = np.arange(len(pivot)) - np.searchsorted(pivot, pivot)
        self.starts = np.flatnonzero(offset_in_cell % ANNULUS_VECTORS == 0)
        self.ends = np.append(self.starts[1:], len(pivot))
        self.rings = {
            "pivot": pivot[self.starts],
            "inner": distance[self.starts],
            "outer": distance[self.ends - 1],
            "square": np.maximum.reduceat(entries["square"].to_numpy(), self.starts),
        }
        self.pivots = pivots
        self.ids = entries["vec_id"].to_numpy()
        self.vectors = _to_matrix(entries["vector"].combine_chunks(), pivots.shape[1])

    def search(self, batch: pa.RecordBatch, k: int) -> np.ndarray:
        """Return the query ids, vector ids and scores of each query's top `k` in this shard."""
        queries = _to_matrix(batch["vector"], self.pivots.shape[1])
        query_ids = batch["query_id"].to_numpy()
        lower_bounds = batch["floor"].to_numpy().copy()
        upper_bounds = _score_upper_bounds(queries, self.pivots, self.rings)
        # Each query scans its best annulus in the first round, the next two in the second, and so
        # on. Within a round, all queries that scan the same annulus are scored together.
        rounds = np.log2(
            1 + np.argsort(np.argsort(-upper_bounds, axis=1), axis=1)
        ).astype(int)

        best_scores = np.full((len(queries), k), _NO_SCORE)
        best_ids = np.zeros((len(queries), k), np.int64)
        for round_idx in range(rounds.max() + 1):
            should_scan = (rounds == round_idx) & (
                upper_bounds >= lower_bounds[:, None]
            )
            if not should_scan.any():
                break
            for annulus in np.flatnonzero(should_scan.any(axis=0)):
                query_idx = np.flatnonzero(should_scan[:, annulus])
                rows = slice(self.starts[annulus], self.ends[annulus])
                scores = _inner_products(queries[query_idx], self.vectors[rows])
                scores[query_ids[query_idx, None] == self.ids[rows]] = _NO_SCORE
                may_improve = scores.max(axis=1) >= lower_bounds[query_idx]
                query_idx = query_idx[may_improve]
                scores = np.hstack([best_scores[query_idx], scores[may_improve]])
                ids = np.hstack(
                    [best_ids[query_idx], np.tile(self.ids[rows], (len(query_idx), 1))]
                )
                order = np.lexsort((ids, -scores))[:, :k]
                best_scores[query_idx] = np.take_along_axis(scores, order, axis=1)
                best_ids[query_idx] = np.take_along_axis(ids, order, axis=1)
                lower_bounds[query_idx] = np.maximum(
                    lower_bounds[query_idx], best_scores[query_idx, -1]
                )

        query_idx, rank = np.nonzero(best_scores != _NO_SCORE)
        return np.array(
            [
                query_ids[query_idx],
                best_ids[query_idx, rank],
                best_scores[query_idx, rank],
            ]
        )
