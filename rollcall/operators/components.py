"""Connected components by iterative graph contraction.

In each iteration every task finds the components within its own partition of the edges, and each
node is relabelled with the lowest-ranked node that any task found it connected to. Ranks are
randomized per iteration, so even a long chain loses a constant fraction of its nodes every time
(Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020). The graph
is partitioned by edge rather than by node, so a high-degree node is spread over many tasks.
"""

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from rollcall.operators.skew import salted_join
from rollcall.sources.scratch import materialize, materialize_counted

# How many edges one task holds in memory.
EDGES_PER_TASK = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of the undirected edges (`a`, `b`) as (`node`, `component`).

    The label is one of the component's own nodes. Nodes that only have self-loops are omitted.
    """
    mappings = []
    while True:
        edges, edge_count = materialize_counted(_deduplicate_edges(edges), "edges")
        num_partitions = max(1, ceil(edge_count / EDGES_PER_TASK))
        mapping = materialize(
            _contract_graph(edges, num_partitions, seed=len(mappings)), "components"
        )
        mappings.append(mapping)
        if num_partitions == 1:
            break
        edges = _relabel_nodes(edges, ["a", "b"], mapping)

    # Compose from the last and smallest mapping back to the first.
    labels = mappings.pop()
    while mappings:
        labels = materialize(
            _relabel_nodes(mappings.pop(), ["component"], labels), "components"
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _relabel_nodes(
    rows: DataFrame, columns: Sequence[str], mapping: DataFrame
) -> DataFrame:
    relabelled = rows
    for name in columns:
        new_labels = mapping.select("node", "component").toDF(name, "_new")
        joined = salted_join(relabelled, new_labels, [name], count_in=rows)
        relabelled = joined.withColumn(name, coalesce("_new", name)).select(
            *rows.columns
        )
    return relabelled


def _contract_graph(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    ranks = {f"{endpoint}_rank": xxhash64(endpoint, lit(seed)) for endpoint in "ab"}
    # The final iteration is complete only if all remaining edges are in a single partition.
    partitioned = (
        edges.repartitionByRange(num_partitions, "a", "b")
        if num_partitions > 1
        else edges.coalesce(1)
    )
    roots = partitioned.withColumns(ranks).mapInArrow(
        _find_local_roots, f"node {node_type}, root {node_type}, rank bigint"
    )
    return roots.groupBy("node").agg(
        F.min(struct("rank", "root"))["root"].alias("component")
    )


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node reachable through this partition's edges."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    nodes = endpoints.dictionary
    node_indices = endpoints.indices.to_numpy()
    rank = np.empty(len(nodes), np.int64)
    rank[node_indices] = np.append(
        edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()
    )

    rank_order = np.argsort(rank)
    left, right = np.argsort(rank_order)[node_indices].reshape(2, -1)
    root = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        left, right = root[left], root[right]

    root_indices = rank_order[root]
    yield pa.record_batch(
        {
            "node": nodes.take(rank_order),
            "root": nodes.take(root_indices),
            "rank": rank[root_indices],
        }
    )
