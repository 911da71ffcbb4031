"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al. 2014).

Before each step, every task contracts its edges into stars, which resolves components whose edges
are co-located. No step collects a node's adjacency list, so there is no limit on node degree.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.frames import broadcast_if_small
from loanloom.operators.skew import join_lookup
from loanloom.runtime import estimate_input_bytes, materialize

EDGE_SCHEMA = "node bigint, other bigint"
BYTES_PER_TASK = 8 << 20
_LINKS_AT_ONCE = 1 << 19

Edges = tuple[np.ndarray, np.ndarray]


def _build_star_edges(chunks: list[Edges]) -> Edges:
    """Return an edge from each non-root node to its root, the smallest node in its component."""
    nodes, endpoints = np.unique(
        np.hstack([np.empty((2, 0), np.int64), *chunks]), return_inverse=True
    )
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parent != np.arange(len(nodes))
    return nodes[is_leaf], nodes[parent[is_leaf]]


def spanning_edges(links: Iterable[Edges]) -> Iterator[Edges]:
    """Reduce the edge set in bounded memory while preserving connectivity."""
    chunks, n_edges = [], 0
    for chunk in links:
        chunks.append(chunk)
        n_edges += len(chunk[0])
        if n_edges > _LINKS_AT_ONCE:
            chunks = [_build_star_edges(chunks)]
            if len(chunks[0][0]) > _LINKS_AT_ONCE // 2:
                yield chunks.pop()
            n_edges = sum(len(nodes) for nodes, _ in chunks)
    yield _build_star_edges(chunks)


def edges_to_batches(links: Iterable[Edges]) -> Iterator[pa.RecordBatch]:
    """Convert edge arrays to Arrow record batches with `EDGE_SCHEMA`."""
    return (pa.record_batch({"node": src, "other": dst}) for src, dst in links)


def _contract_edges(links: DataFrame, bytes_per_task: int) -> DataFrame:
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return edges_to_batches(
            spanning_edges(
                (batch[0].to_numpy(), batch[1].to_numpy()) for batch in batches
            )
        )

    return links.coalesce(
        max(math.ceil(estimate_input_bytes(links) / bytes_per_task), 1)
    ).mapInArrow(contract, EDGE_SCHEMA)


def _large_star(links: DataFrame) -> DataFrame:
    min_dst = links.groupBy("node").agg(F.min("other")).toDF("other", "lowest")
    return join_lookup(links, min_dst, ["other"], ["node"], "left").selectExpr(
        "node", "nvl(lowest, other) AS other"
    )


def _small_star(links: DataFrame) -> DataFrame:
    min_dst = links.groupBy("node").agg(F.min("other").alias("lowest"))
    joined = join_lookup(links, min_dst, ["node"], ["other"])
    return joined.selectExpr(
        "if(other = lowest, node, other) AS node", "lowest AS other"
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Check that every node pointing to a smaller node appears in exactly one edge."""
    endpoints = links.selectExpr("stack(2, node, true, other, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(points) AND count(*) > 1 AS open"))
        .filter("open")
        .count()
        == 0
    )


def find_connected_components(
    links: DataFrame, bytes_per_task: int = BYTES_PER_TASK
) -> DataFrame:
    """Return `EDGE_SCHEMA` rows mapping each connected node to its component's root (smallest node), omitting roots."""
    steps = cycle((_large_star, _small_star))
    while not _is_star_forest(
        links := materialize(_contract_edges(materialize(links), bytes_per_task))
    ):
        links = next(steps)(links).distinct()
    return links


def with_component(nodes: DataFrame, links: DataFrame, rank_col: str) -> DataFrame:
    """Add a `component` column holding the minimum `rank_col` in each node's connected component.

    `nodes` must have one row per `node`, and `links` must follow `EDGE_SCHEMA`.
    """
    star_edges = find_connected_components(links)
    members = star_edges.union(star_edges.select("other", "other").distinct())
    joined = nodes.join(broadcast_if_small(members), "node", "left")
    min_ranks = materialize(
        joined.filter("other IS NOT NULL")
        .groupBy("other")
        .agg(F.min(rank_col).alias("component"))
    )
    labelled = join_lookup(joined, min_ranks, ["other"], ["node"], "left")
    return labelled.select(
        *nodes.columns, F.coalesce("component", rank_col).alias("component")
    )
