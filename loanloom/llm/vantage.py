"""Exact Hamming-distance self-join of 64-bit fingerprints using vantage-point trees (Yianilos 1993).

Each node assigns fingerprints within `threshold` bits of its vantage point to its inner child, and
those beyond `threshold` - radius to its outer child. By the triangle inequality, the distances from
two matching fingerprints to the vantage point differ by at most the radius, so they share a child
and no comparisons across children are needed. The top of the tree is fitted on a sample. Its leaves
are the overlapping shards that Spark shuffles, and each task builds the subtree for its shard.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.components import EDGE_SCHEMA, Edges, edges_to_batches, spanning_edges

MAX_SHARD_ROWS = 500_000
MAX_SAMPLE_ROWS = 1_000_000
_MIN_SHARD_ROWS = 2_000
_SAMPLE_ROWS_PER_SHARD = 64
_LEAF_ROWS = 256
_VANTAGE_CANDIDATES = 3
_MAX_CHILD_FRACTION = 0.8
_COMPARISONS_PER_BATCH = 1 << 20

# A leaf is a shard ID. An internal node is (vantage point, threshold, inner subtree, outer subtree).
Tree = int | tuple[np.uint64, int, "Tree", "Tree"]


def _find_best_split(points: np.ndarray, radius: int) -> tuple[np.uint64, int] | None:
    """Return the vantage point and threshold that minimise the larger child, or None if too clustered to split."""
    candidates = []
    for vantage in points[:: math.ceil(len(points) / _VANTAGE_CANDIDATES)]:
        cumulative_counts = np.bincount(
            np.bitwise_count(points ^ vantage), minlength=65 + radius
        ).cumsum()
        larger_child_sizes = np.maximum(
            cumulative_counts[radius:], len(points) - cumulative_counts[:65]
        )
        candidates.append(
            (
                larger_child_sizes.min(),
                vantage,
                int(larger_child_sizes.argmin()) + radius,
            )
        )
    child_size, vantage, threshold = min(candidates)
    return (
        (vantage, threshold)
        if child_size <= _MAX_CHILD_FRACTION * len(points)
        else None
    )


def _split_points(
    points: np.ndarray, vantage: np.uint64, threshold: int, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = np.bitwise_count(points ^ vantage)
    return points[distances <= threshold], points[distances > threshold - radius]


def fit_tree(
    sample: np.ndarray, radius: int, leaf_size: float, shard_ids: Iterator[int]
) -> Tree:
    """Split a sample into leaves of at most `leaf_size` points where possible, labelling them from `shard_ids`."""
    if len(sample) <= leaf_size or not (split := _find_best_split(sample, radius)):
        return next(shard_ids)
    return *split, *(
        fit_tree(child, radius, leaf_size, shard_ids)
        for child in _split_points(sample, *split, radius)
    )


def route_to_shards(
    tree: Tree, points: np.ndarray, radius: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (shard ID, points in that shard) for each shard that receives points."""
    if isinstance(tree, int):
        yield tree, points
        return
    vantage, threshold, *subtrees = tree
    for subtree, child in zip(
        subtrees, _split_points(points, vantage, threshold, radius)
    ):
        if len(child):
            yield from route_to_shards(subtree, child, radius)


def find_pairs_within_radius(points: np.ndarray, radius: int) -> Iterator[Edges]:
    """Yield all pairs of distinct points within `radius` as signed integers, with duplicates where leaves overlap."""
    if len(points) > _LEAF_ROWS and (split := _find_best_split(points, radius)):
        for child in _split_points(points, *split, radius):
            yield from find_pairs_within_radius(child, radius)
        return
    batch_size = _COMPARISONS_PER_BATCH // max(len(points), 1) + 1
    for start in range(0, len(points), batch_size):
        tail = points[start:]
        rows, columns = divmod(
            np.flatnonzero(np.bitwise_count(tail[:batch_size, None] ^ tail) <= radius),
            len(tail),
        )
        if (in_upper_triangle := rows < columns).any():
            yield tail[rows[in_upper_triangle]].view(np.int64), tail[
                columns[in_upper_triangle]
            ].view(np.int64)


def _assign_shards(
    nodes: DataFrame, radius: int, max_shard_rows: int, max_sample_rows: int
) -> DataFrame:
    """Return one (shard, node) row for each shard that a node belongs to.

    The target shard size is half of `max_shard_rows`, or smaller to keep all cores busy.
    """
    node_count = nodes.count()
    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    shard_rows = min(max_shard_rows / 2, max(node_count / parallelism, _MIN_SHARD_ROWS))
    sample_rows = min(
        math.ceil(_SAMPLE_ROWS_PER_SHARD * node_count / shard_rows), max_sample_rows
    )
    sample = (
        nodes.orderBy(F.xxhash64("node"))
        .limit(sample_rows)
        .toArrow()["node"]
        .to_numpy()
        .view(np.uint64)
    )
    tree = fit_tree(
        sample,
        radius,
        max(len(sample) * shard_rows / max(node_count, 1), 4),
        iter(range(2**31)),
    )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_ids, shard_points = zip(
                *route_to_shards(tree, batch[0].to_numpy().view(np.uint64), radius)
            )
            shards = np.repeat(shard_ids, [len(points) for points in shard_points])
            yield pa.record_batch(
                {"shard": shards, "node": np.concatenate(shard_points).view(np.int64)}
            )

    return nodes.mapInArrow(route_batches, "shard bigint, node bigint")


def _tile_oversized_shards(shards: DataFrame, max_shard_rows: int) -> DataFrame:
    """Split oversized shards into blocks and replicate each row to every block pair (`tile`) containing its block."""
    block_counts = (
        shards.groupBy("shard")
        .agg(F.ceil(F.count("*") / max_shard_rows).alias("blocks"))
        .filter("blocks > 1")
    )
    # Safe to broadcast: there is at most one row per leaf, and the tree was fitted on a bounded sample.
    replicated = shards.join(F.broadcast(block_counts), "shard", "left").selectExpr(
        "shard",
        "node",
        "pmod(xxhash64(node, shard), nvl(blocks, 1)) AS own",
        "explode(sequence(0, nvl(blocks, 1) - 1)) AS partner",
    )
    return replicated.selectExpr(
        "shard",
        "node",
        "shiftleft(least(own, partner), 32) + greatest(own, partner) AS tile",
    )


def hamming_join(
    nodes: DataFrame,
    radius: int,
    spanning: bool = False,
    max_shard_rows: int = MAX_SHARD_ROWS,
    max_sample_rows: int = MAX_SAMPLE_ROWS,
) -> DataFrame:
    """Return edges (`EDGE_SCHEMA`) between the distinct, non-null fingerprints in `node` at most `radius` bits apart.

    Each pair appears once, with the larger value first. With `spanning`, tasks return only enough edges
    to preserve the connected components. Each task holds at most about 2 * `max_shard_rows` fingerprints,
    and the top of the tree is fitted on at most `max_sample_rows` rows. Neither limit affects the result.
    """

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        pairs = find_pairs_within_radius(
            np.sort(tile["node"].to_numpy().view(np.uint64)), radius
        )
        schema = pa.schema({"node": pa.int64(), "other": pa.int64()})
        return pa.Table.from_batches(
            edges_to_batches(spanning_edges(pairs) if spanning else pairs), schema
        )

    tiles = _tile_oversized_shards(
        _assign_shards(nodes.select("node"), radius, max_shard_rows, max_sample_rows),
        max_shard_rows,
    )
    edges = tiles.groupBy("shard", "tile").applyInArrow(find_tile_edges, EDGE_SCHEMA)
    if spanning:
        return edges
    return edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    ).distinct()
