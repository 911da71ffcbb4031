"""Distributed random forest training in Spark (Panda et al. 2009).

The training sample is binned once and cached at a few bytes per row; later passes read only this cache.
Root nodes and nodes too large for one task are split using label histograms aggregated in Spark, one
pass per level. For each group of trees, the in-bag rows of the remaining nodes are then shuffled by
node, and each subtree is completed within one task. A large node that cannot be split, such as one
holding a million duplicate records, is never shuffled.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanloom.models.bundles import Bundles
from loanloom.models.data import Block, FitRows, CachedSubset, TrainingData
from loanloom.models.forest_growth import (
    Growth,
    Rules,
    bootstrap_draws,
    label_histogram,
    pack_bins_and_labels,
)
from loanloom.models.settings import ROWS_PER_TASK, Forest
from loanloom.models.trees import gather, build_histogram_layout, reach
from loanloom.operators.partials import unpack
from loanloom.runtime import run_concurrently, eager_shuffle_cleanup

TREES_PER_GROUP = 10
# Levels with more nodes take several passes, limiting each pass's histograms to a few megabytes.
NODES_PER_PASS = 16_000
# Below this row count, a single tree group has too few subtrees to use all cores.
_MIN_ROWS_FOR_ALL_CORES = 20_000_000
_MAX_CONCURRENT_GROUPS = 4


class _Branch(NamedTuple):
    path: np.uint64
    depth: int


def _iter_bootstrap_rows(
    top: Growth, sampling_keys: np.ndarray, columns: np.ndarray, node_mask: np.ndarray
) -> Iterator[tuple]:
    """For each tree, yield the indices, node IDs and bootstrap weights of in-bag rows in the selected nodes."""
    for root in range(len(top.salts)):
        weights = bootstrap_draws(sampling_keys, top.salts[root : root + 1])[0]
        node_ids = reach(top.nodes, columns, root, top.depth)
        rows = np.flatnonzero((weights > 0) & gather(node_mask, node_ids))
        yield rows, gather(node_ids, rows), gather(weights, rows)


def _block_histogram(
    block: tuple, bundles: Bundles, top: Growth, first_slot: int
) -> np.ndarray:
    sampling_keys, labels, codes = block
    layout = build_histogram_layout(
        top.layout.candidates[first_slot : first_slot + NODES_PER_PASS],
        top.rules.bin_counts,
    )
    columns = bundles.columns(codes)
    slots = top.slots() - first_slot
    packed_bins = pack_bins_and_labels(np.ascontiguousarray(columns.T), labels)
    return sum(
        label_histogram(
            layout,
            packed_bins,
            rows * len(columns),
            gather(slots, node_ids),
            weights.astype(float),
        )
        for rows, node_ids, weights in _iter_bootstrap_rows(
            top, sampling_keys, columns, (slots >= 0) & (slots < len(layout.starts))
        )
    )


def _grow_top_levels(
    sample: CachedSubset, bundles: Bundles, top: Growth, rows_per_task: int
) -> dict[int, _Branch]:
    """Split nodes until each open node fits in one task, and return the roots of the pending subtrees."""
    subtree_roots = {}
    while len(top.open_nodes):
        offsets = range(0, len(top.open_nodes), NODES_PER_PASS)
        histograms = [
            sample.sum(
                partial(_block_histogram, bundles=bundles, top=top, first_slot=offset)
            )
            for offset in offsets
        ]
        is_large = top.split(np.concatenate(histograms)) > rows_per_task
        for node_id, path_hash in zip(
            top.open_nodes[~is_large].tolist(), top.paths[~is_large]
        ):
            subtree_roots[node_id] = _Branch(path_hash, top.depth)
        top.open(top.open_nodes[is_large], top.paths[is_large])
    return subtree_roots


def plan_tree_groups(
    setting: Forest, fit_rows: FitRows, row_count: int = ROWS_PER_TASK
) -> list[np.ndarray]:
    """Split the tree IDs into groups that share passes over the data.

    The group size is `TREES_PER_GROUP`, scaled up proportionally when the sample has fewer than `row_count` rows.
    """
    group_size = int(TREES_PER_GROUP * max(row_count / fit_rows.label_counts.sum(), 1))
    return np.split(
        np.arange(setting.tree_count), range(group_size, setting.tree_count, group_size)
    )


def map_tree_groups(
    data: TrainingData,
    fit_rows: FitRows,
    setting: Forest,
    grow_fn: Callable,
    groups: list[np.ndarray] | None = None,
) -> list:
    """Return `grow_fn(sample, rules, tree_ids)` for each tree group, using `plan_tree_groups` by default.

    The cached sample contains sampling keys, labels and encoded bins.
    """
    bundles = Bundles.of(fit_rows.bin_counts)
    rules = Rules.of(setting, fit_rows, data.seed)
    row_count = fit_rows.label_counts.sum()

    def encode_block(block: Block) -> tuple:
        sampling_keys, labels, bins = fit_rows.binned(block)
        return sampling_keys, labels.astype(np.uint8), bundles.encode(bins)

    spark = data.rows.sparkSession
    concurrency = min(
        _MAX_CONCURRENT_GROUPS, math.ceil(_MIN_ROWS_FOR_ALL_CORES / row_count)
    )
    with data.subset(encode_block, row_count) as sample, eager_shuffle_cleanup(spark):
        jobs = (
            partial(grow_fn, sample, rules, tree_ids)
            for tree_ids in groups or plan_tree_groups(setting, fit_rows)
        )
        return run_concurrently(spark, *jobs, at_once=concurrency)


def grow_trees(
    sample: CachedSubset,
    rules: Rules,
    tree_ids: np.ndarray,
    keep: Callable[[int, Growth], pa.RecordBatch],
    schema: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> tuple[Growth, DataFrame]:
    """Grow a group of trees and return their top levels and a DataFrame of subtree results.

    `keep(node_id, subtree)` converts each completed subtree to a record batch matching `schema`.
    """
    top = Growth(rules, tree_ids)
    bundles = Bundles.of(rules.bin_counts)
    subtree_roots = _grow_top_levels(sample, bundles, top, rows_per_task)
    is_subtree_root = np.isin(np.arange(len(top.nodes.left)), list(subtree_roots))
    # Each shuffled row holds its encoded bins, label and bootstrap weight.
    bytes_per_row = len(bundles.members) + 2

    def serialize_rows_by_node(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sampling_keys, labels, codes in unpack(batches):
            for tree_id, (rows, node_ids, weights) in zip(
                tree_ids,
                _iter_bootstrap_rows(
                    top, sampling_keys, bundles.columns(codes), is_subtree_root
                ),
            ):
                order = node_ids.astype(
                    np.min_scalar_type(len(is_subtree_root))
                ).argsort(kind="stable")
                rows = rows[order]
                node_ids = node_ids[order]
                weights = weights[order]
                offsets = np.flatnonzero(np.diff(node_ids, prepend=-1))
                chunks = np.split(
                    np.column_stack([codes.take(rows, axis=0), labels[rows], weights]),
                    offsets,
                )[1:]
                payloads = pa.array([chunk.tobytes() for chunk in chunks], pa.binary())
                yield pa.record_batch(
                    {
                        "drawn": payloads,
                        "tree": np.full(len(offsets), tree_id),
                        "node": node_ids[offsets],
                    }
                )

    def grow_subtree(group: pa.Table) -> pa.Table:
        path_hash, depth = subtree_roots[node_id := group["node"][0].as_py()]
        rows = np.frombuffer(b"".join(group["drawn"].to_pylist()), np.uint8).reshape(
            -1, bytes_per_row
        )
        bins = np.ascontiguousarray(bundles.columns(rows[:, :-2]).T)
        subtree = Growth(
            rules, group["tree"][:1].to_numpy(), np.array([path_hash]), depth
        )
        return pa.Table.from_batches(
            [keep(node_id, subtree.finish_drawn(bins, rows[:, -2], rows[:, -1]))]
        )

    rows_by_node = sample.blocks.mapInArrow(
        serialize_rows_by_node, "drawn binary, tree bigint, node bigint"
    ).groupBy("node")
    return top, rows_by_node.applyInArrow(grow_subtree, schema)
