"""Connected components for graphs that may have high-degree nodes and very long paths."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.operators.joins import SkewedRows
from foliomill.workspace import materialize

# Number of edges a task merges at a time, regardless of partition size.
EDGES_PER_CHUNK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node in a two-column edge DataFrame.

    Uses randomized contraction until no edges remain: each node picks as its leader the connected
    node with the lowest random rank visible to its task, and edge endpoints are replaced by their
    leaders. Random ranks shrink even long paths by a constant factor, so the iteration count is
    logarithmic (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges = materialize(edges.toDF("a", "b"))
    leader_mappings = []
    for iteration in count():
        leaders = materialize(_choose_leaders(edges, iteration))
        leader_mappings.append(leaders)
        edges = materialize(_contract_edges(edges, leaders))
        if edges.isEmpty():
            break

    components = leader_mappings.pop().toDF("node", "component")
    for leaders in reversed(leader_mappings):
        components = _propagate_components(leaders, components)
    return components


def add_edges(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Incrementally update a :func:`connected_components` result with materialized ``edges``.

    Only the new edges are traversed, after mapping their endpoints to the existing components.
    """
    edges = edges.toDF("a", "b")
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"))
    leader = F.coalesce(F.max("component"), "node").alias("leader")
    nodes = components.unionByName(endpoints, allowMissingColumns=True)
    leaders = materialize(nodes.groupBy("node").agg(leader))
    return _propagate_components(
        leaders, connected_components(_contract_edges(edges, leaders))
    )


def _propagate_components(
    leaders: DataFrame, leader_components: DataFrame
) -> DataFrame:
    """Assign each node its leader's component, falling back to the leader's own ID."""
    joined = SkewedRows(leaders, "leader", ["node"]).join(
        leader_components.withColumnRenamed("node", "leader"), "left"
    )
    component = F.coalesce("component", "leader").alias("component")
    return materialize(joined.select("node", component))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    contracted = edges
    for src, dst in (("a", "b"), ("b", "a")):
        joined = SkewedRows(contracted, src, [dst], like=edges).join(
            leaders.toDF(src, "leader")
        )
        contracted = joined.withColumn(src, F.col("leader")).select("a", "b").distinct()
    return contracted.filter(F.col("a") != F.col("b"))


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    symmetric_edges = edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("a", "b")
    )
    ranks = [
        F.xxhash64(endpoint, F.lit(seed)).alias(f"{endpoint}_lot")
        for endpoint in ("a", "b")
    ]
    node_type = edges.schema["a"].dataType.simpleString()
    # Rebalancing co-locates each node's edges but splits high-degree nodes across tasks.
    candidates = (
        symmetric_edges.hint("rebalance", "a")
        .select("a", "b", *ranks)
        .mapInArrow(
            _propose_leaders, f"node {node_type}, leader {node_type}, lot bigint"
        )
    )
    return candidates.groupBy("node").agg(F.min_by("leader", "lot").alias("leader"))


def _propose_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk = []
    for batch in batches:
        for start in range(0, len(batch), EDGES_PER_CHUNK):
            chunk.append(batch.slice(start, EDGES_PER_CHUNK))
            if sum(map(len, chunk)) >= EDGES_PER_CHUNK:
                yield _find_min_rank_leaders(pa.Table.from_batches(chunk))
                chunk = []
    if chunk:
        yield _find_min_rank_leaders(pa.Table.from_batches(chunk))


def _find_min_rank_leaders(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the node with the lowest rank (``lot``) reachable within the chunk."""
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[endpoints.indices] = np.concatenate([edges["a_lot"], edges["b_lot"]])
    # Number the nodes in rank order so that merging two leaders always keeps the smaller index.
    rank_order = np.argsort(ranks)
    a, b = np.argsort(rank_order)[endpoints.indices].reshape(2, -1)
    leader = np.arange(len(ranks))
    while (leader[a] != leader[b]).any():
        np.minimum.at(
            leader, np.maximum(leader[a], leader[b]), np.minimum(leader[a], leader[b])
        )
        while (leader != leader[leader]).any():
            leader = leader[leader]
    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch(
        {"node": nodes, "leader": nodes.take(leader), "lot": ranks[rank_order][leader]}
    )
