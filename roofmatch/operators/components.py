"""Connected components of a graph of any size and diameter."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roofmatch.operators.skew import skew_join
from roofmatch.storage.scratch import stage, stage_and_count

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, component`` for all endpoints ``u, v``; a component's id is one of its nodes.

    Each task contracts its edges, in chunks of ``edges_per_task``, to one root per local component.
    A node assigned to several roots connects them, forming a smaller graph that is solved
    recursively. Roots are chosen by hash, so a long path shrinks by a constant factor at each level
    regardless of id order. No task needs to hold an entire component.
    """
    return _compute_components(edges, edges_per_task, level=0)


def _compute_components(edges: DataFrame, edges_per_task: int, level: int) -> DataFrame:
    local_components = stage(_compute_local_components(edges, edges_per_task, level))
    min_hash_root = expr(f"min_by(root, xxhash64({level}, root)) AS component")
    labels = local_components.groupBy("node").agg(min_hash_root)
    conflicts = skew_join(local_components, labels, ["node"]).filter(
        "root != component"
    )
    root_edges = conflicts.selectExpr("root AS u", "component AS v").distinct()
    root_edges, n_root_edges = stage_and_count(root_edges)
    if not n_root_edges:
        return labels
    root_edges = root_edges.repartition(math.ceil(n_root_edges / edges_per_task), "u")
    if n_root_edges <= edges_per_task:
        merged = stage(_compute_local_components(root_edges, edges_per_task, level + 1))
    else:
        merged = _compute_components(root_edges, edges_per_task, level + 1)
    relabelled = skew_join(
        labels, merged.toDF("component", "merged"), ["component"], "left"
    )
    return relabelled.selectExpr("node", "coalesce(merged, component) AS component")


def _compute_local_components(
    edges: DataFrame, edges_per_task: int, level: int
) -> DataFrame:
    """Return one ``node, root`` row for every chunk of edges in which the node occurs."""
    node_type = edges.schema["u"].dataType.simpleString()
    ranks = (f"xxhash64({level}, {endpoint}) AS {endpoint}_rank" for endpoint in "uv")
    return edges.selectExpr("u", "v", *ranks).mapInArrow(
        lambda batches: map(_contract_edges, _chunk_batches(batches, edges_per_task)),
        f"node {node_type}, root {node_type}",
    )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= chunk_size:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _contract_edges(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node reachable through these edges."""
    endpoints = pa.concat_arrays(
        edges["u"].chunks + edges["v"].chunks
    ).dictionary_encode()
    u, v = endpoints.indices.to_numpy().reshape(2, -1)
    rank = np.empty(len(endpoints.dictionary), np.int64)
    rank[u], rank[v] = edges["u_rank"].to_numpy(), edges["v_rank"].to_numpy()
    sort_order = np.argsort(rank)
    sorted_position = np.argsort(sort_order)
    u = sorted_position[u]
    v = sorted_position[v]
    root = np.arange(len(sorted_position))
    while (root[u] != root[v]).any():
        np.minimum.at(root, np.maximum(root[u], root[v]), np.minimum(root[u], root[v]))
        while (root != root[root]).any():
            root = root[root]
    nodes = endpoints.dictionary.take(sort_order)
    return pa.record_batch({"node": nodes, "root": nodes.take(root)})
