"""Connected components of a large graph.

Alternates the two steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014):
redirecting edges to their grandparent (pointer jumping) and merging each node's parents. The second
step contracts up to ``EDGES_PER_TASK`` edges at once, which eliminates most iterations and bounds
task memory. The edge count never grows, and each iteration halves the length of a long path.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import salted_join
from ordermill.storage.scratch import materialize

EDGES_PER_TASK = 1_000_000
_EDGE_SCHEMA = "node bigint, parent bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum node ID in its component as ``parent``.

    Input edges must point from a ``node`` to a smaller ``parent``. Root nodes have no output row.
    """
    edges = materialize(edges.select("node", "parent"))
    edge_count = edges.count()
    if edge_count <= EDGES_PER_TASK:
        return materialize(
            edges.coalesce(1).mapInArrow(_contract_partition, _EDGE_SCHEMA)
        )
    num_partitions = 2 * edge_count // EDGES_PER_TASK
    while True:
        # Each chunk emits one edge per node, so high-degree nodes add few rows to the next shuffle.
        star_edges = materialize(
            edges.repartition(num_partitions, "node").mapInArrow(
                _contract_partition, _EDGE_SCHEMA
            )
        )
        if _has_converged(star_edges):
            return star_edges
        grandparents = (
            star_edges.groupBy("node").min("parent").toDF("parent", "grandparent")
        )
        edges = salted_join(
            star_edges, grandparents, ["parent"], spread_by="node", how="left"
        )
        edges = edges.selectExpr("node", "coalesce(grandparent, parent) AS parent")


def _has_converged(star_edges: DataFrame) -> bool:
    """Return whether every node has a single parent and every parent is a root."""
    return (
        star_edges.selectExpr(
            "stack(2, node, parent, parent, parent) AS (member, centre)"
        )
        .groupBy("member")
        .agg((F.min("centre") != F.max("centre")).alias("disagree"))
        .where("disagree")
        .isEmpty()
    )


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges in chunks. Only high-degree nodes cause multiple chunks."""
    chunk, chunk_size = [], 0
    for batch in batches:
        if chunk and chunk_size + len(batch) > EDGES_PER_TASK:
            yield _contract_edges(pa.Table.from_batches(chunk))
            chunk, chunk_size = [], 0
        chunk.append(batch)
        chunk_size += len(batch)
    if chunk:
        yield _contract_edges(pa.Table.from_batches(chunk))


def _contract_edges(edges: pa.Table) -> pa.RecordBatch:
    """Point each non-root node directly at the smallest node connected to it by these edges."""
    node_ids, endpoints = np.unique(
        [column.to_numpy() for column in edges.columns], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(node_ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        endpoints = root[endpoints]
    has_parent = root != np.arange(len(node_ids))
    return pa.record_batch(
        {"node": node_ids[has_parent], "parent": node_ids[root[has_parent]]}
    )
