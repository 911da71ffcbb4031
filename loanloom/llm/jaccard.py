"""Exact Jaccard similarity verification within MinHash buckets of any size.

Each bucket is split into task-sized blocks that are verified independently. Every band partitions
its members differently, so this pass connects nearly all of a large near-duplicate group. Only the
members still outside their bucket's largest component are then compared against all blocks. This
gives the same connected components as verifying every candidate pair, without a row per pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.components import (
    EDGE_SCHEMA,
    Edges,
    edges_to_batches,
    find_connected_components,
    spanning_edges,
)
from loanloom.operators.skew import join_lookup
from loanloom.runtime import materialize

BLOCK_MEMBERS = 512
_SHINGLES_PER_MEMBER = 512
_CELLS_PER_BATCH = 1 << 22


def _find_similarity_edges(
    nodes: np.ndarray, shingles: pa.ListArray, threshold: float
) -> Edges:
    """Return edges that connect all nodes whose shingle sets meet the Jaccard threshold."""
    sizes = shingles.value_lengths().to_numpy()
    _, shingle_ids, counts = np.unique(
        shingles.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    n_shared = np.count_nonzero(counts > 1)
    rows = np.arange(len(nodes)).repeat(sizes)[is_shared]
    columns = (counts > 1).cumsum()[shingle_ids[is_shared]] - 1
    intersections = np.zeros((len(nodes), len(nodes)))
    stride = _CELLS_PER_BATCH // len(nodes) + 1
    for start in range(0, n_shared, stride):
        in_batch = (columns >= start) & (columns < start + stride)
        incidence = np.zeros((len(nodes), min(n_shared - start, stride)), np.float32)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersections += incidence @ incidence.T
    is_similar = (
        intersections / (sizes[:, None] + sizes - intersections) >= threshold
    ) | np.eye(len(nodes), dtype=bool)
    # Nodes with the same first neighbor are connected through it, so most edges of a dense cluster can be skipped.
    first_neighbor = is_similar.argmax(axis=1)
    left, right = np.nonzero(is_similar & (first_neighbor[:, None] < first_neighbor))
    return np.append(nodes, nodes[left]), np.append(nodes[first_neighbor], nodes[right])


def _build_blocks(
    members: DataFrame, shingle_sets: DataFrame, *extra_keys: str
) -> DataFrame:
    grouped = members.join(shingle_sets.select("node", "shingles"), "node").groupBy(
        "band", "block", *extra_keys
    )
    return grouped.agg(F.collect_list(F.struct("node", "shingles")).alias("members"))


def _verify_candidates(tiles: DataFrame, threshold: float) -> DataFrame:
    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (tile.values.flatten() for batch in batches for tile in batch[0])
        edges = (
            _find_similarity_edges(nodes.to_numpy(), shingles, threshold)
            for nodes, shingles in members
        )
        return edges_to_batches(spanning_edges(edges))

    return tiles.select("members").mapInArrow(verify_partition, EDGE_SCHEMA)


def _get_bucket_members(shingle_sets: DataFrame, block_members: int) -> DataFrame:
    """Return (band, node, load, blocks) for multi-node buckets, deduplicating buckets with identical members."""
    load = F.greatest(F.lit(1), F.expr(f"size(shingles) div {_SHINGLES_PER_MEMBER}"))
    members = shingle_sets.select(
        "node", load.alias("load"), F.explode("bands").alias("band")
    )
    buckets = members.groupBy("band").agg(
        F.count("*").alias("size"),
        F.sum("load").alias("load"),
        F.bit_xor(F.xxhash64("node")).alias("roster"),
    )
    distinct_buckets = (
        buckets.filter("size > 1")
        .groupBy("size", "load", "roster")
        .agg(F.min("band").alias("band"))
    )
    block_counts = materialize(
        distinct_buckets.select(
            "band", F.ceil(F.col("load") / block_members).alias("blocks")
        )
    )
    return materialize(join_lookup(members, block_counts, ["band"], ["node"]))


def _build_unmatched_tiles(
    members: DataFrame, shingle_sets: DataFrame, edges: DataFrame, block_members: int
) -> DataFrame:
    """Pair each block of unmatched members with every block in its bucket.

    Unmatched members (`strays`) are those outside the bucket's largest component. Their blocks are numbered first.
    """
    components = find_connected_components(edges)
    with_roots = materialize(
        members.join(components, "node", "left").withColumn(
            "root", F.coalesce("other", "node")
        )
    )
    component_loads = with_roots.groupBy("band", "root").agg(
        F.sum("load").alias("load")
    )
    block_layout = component_loads.groupBy("band").agg(
        F.max(F.struct("load", "root"))["root"].alias("main_root"),
        F.ceil((F.sum("load") - F.max("load")) / block_members).alias("strays"),
        F.ceil(F.max("load") / block_members).alias("mains"),
    )
    with_blocks = join_lookup(
        with_roots, materialize(block_layout.filter("strays > 0")), ["band"], ["node"]
    ).selectExpr(
        "*",
        "if(root = main_root, strays + pmod(xxhash64(node), mains), pmod(xxhash64(node), strays)) AS block",
    )
    block_pairs = _build_blocks(
        with_blocks, shingle_sets, "strays", "mains"
    ).selectExpr(
        "*",
        "explode(sequence(0, if(block < strays, strays + mains, strays) - 1)) AS partner",
    )
    tiles = block_pairs.groupBy(
        "band", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return tiles.agg(F.flatten(F.collect_list("members")).alias("members"))


def find_jaccard_edges(
    shingle_sets: DataFrame, threshold: float, block_members: int = BLOCK_MEMBERS
) -> DataFrame:
    """Return `EDGE_SCHEMA` edges connecting all (node, bands, shingles) rows that share a band and meet the threshold."""
    members = _get_bucket_members(shingle_sets, block_members)
    blocks = _build_blocks(
        members.selectExpr("*", "pmod(xxhash64(node, band), blocks) AS block"),
        shingle_sets,
    )
    edges = materialize(_verify_candidates(blocks, threshold))
    multi_block_members = members.filter("blocks > 1")
    if multi_block_members.isEmpty():
        return edges
    return edges.union(
        _verify_candidates(
            _build_unmatched_tiles(
                multi_block_members, shingle_sets, edges, block_members
            ),
            threshold,
        )
    )
