"""Random forests (Breiman 2001) with a bootstrap sample per tree and a random feature subset per node.

The size of a fully grown tree scales with its training rows, so a forest is fitted on at most `max_fit_rows` rows.
The sample stays distributed during training (see `forest_passes`); only the model is collected to the driver.
Bin thresholds are computed from all rows outside the held-out fold, and all rows are scored.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanloom.models.data import CachedSubset, TrainingData
from loanloom.models.forest_growth import Growth, Rules
from loanloom.models.forest_passes import map_tree_groups, grow_trees, plan_tree_groups
from loanloom.models.settings import Forest
from loanloom.models.trees import (
    TreeNodes,
    TreeRouter,
    TreeClassifier,
    score_distinct_rows,
    gather,
    concat_nodes,
    to_bins,
    walk_on,
)
from loanloom.operators.partials import pack, unpack
from loanloom.runtime import materialize, temporary_copy

# Below this sample size, task startup costs at least as much as growing ten trees, so larger groups are used.
_MIN_ROWS_PER_TREE_GROUP = 600_000


def _grow_complete_trees(
    sample: CachedSubset, rules: Rules, trees: np.ndarray
) -> tuple[TreeNodes, np.ndarray, int]:
    """Grow a group of trees, merge the subtrees into the top levels, and return the nodes, gains and depth."""

    def serialize_subtree(node_id: int, subtree: Growth) -> pa.RecordBatch:
        return pack((node_id, tuple(subtree.nodes), subtree.gains, subtree.depth))

    top, subtrees_df = grow_trees(
        sample, rules, trees, serialize_subtree, "packed binary"
    )
    with temporary_copy(subtrees_df) as materialized_df:
        subtrees = sorted(
            unpack(materialized_df.toArrow().to_batches()),
            key=lambda subtree: subtree[0],
        )
    node_chunks = [top.nodes]
    node_count = len(top.nodes.left)
    gains = top.gains
    depth = top.depth
    for (
        node_id,
        (feature, split_bin, left, value),
        subtree_gains,
        subtree_depth,
    ) in subtrees:
        global_ids = np.append(
            node_id, np.arange(node_count, node_count + len(left) - 1)
        ).astype(np.int32)
        subtree = TreeNodes(feature, split_bin, global_ids[left], value)
        for top_array, subtree_array in zip(top.nodes, subtree):
            top_array[node_id] = subtree_array[0]
        node_chunks.append([array[1:] for array in subtree])
        node_count = node_count + len(left) - 1
        gains = gains + subtree_gains
        depth = max(depth, subtree_depth)
    return TreeNodes(*map(np.concatenate, zip(*node_chunks))), gains, depth


def fit_forest(data: TrainingData, setting: Forest, held_out: int) -> TreeClassifier:
    """Fit a random forest on the rows outside the held-out fold."""
    fit_rows = data.fit_rows(held_out, setting.max_fit_rows, setting.max_bins)
    tree_groups = plan_tree_groups(setting, fit_rows, _MIN_ROWS_PER_TREE_GROUP)
    node_chunks, gains, depths = zip(
        *map_tree_groups(data, fit_rows, setting, _grow_complete_trees, tree_groups)
    )
    nodes, offsets = concat_nodes(node_chunks)
    roots = np.concatenate(
        [offset + np.arange(len(trees)) for offset, trees in zip(offsets, tree_groups)]
    )
    thresholds = [bin_edges.tolist() for bin_edges in fit_rows.thresholds]
    return TreeClassifier(
        data.features, thresholds, max(depths), sum(gains).tolist(), None, roots, nodes
    )


def fit_forests(
    data: TrainingData, fits: Sequence[tuple[Forest, int]]
) -> list[TreeClassifier]:
    """Fit one random forest for each (setting, held-out fold) pair."""
    return [fit_forest(data, setting, held_out) for setting, held_out in fits]


def _covering_settings(settings: Sequence[Forest]) -> dict[Forest, dict[int, Forest]]:
    """Group settings that differ only in tree count and depth, so they can share one fitted forest.

    Each key has its group's maximum tree count and depth, and maps to the group's settings by original index.
    """
    groups = defaultdict(dict)
    for index, setting in enumerate(settings):
        groups[replace(setting, tree_count=1, max_depth=1)][index] = setting
    return {
        replace(
            base_setting,
            tree_count=max(setting.tree_count for setting in group.values()),
            max_depth=max(setting.max_depth for setting in group.values()),
        ): group
        for base_setting, group in groups.items()
    }


def probabilities_of_cuts(
    matrix: np.ndarray, forest: TreeClassifier, cuts: dict[int, Forest]
) -> dict[int, np.ndarray]:
    """Return predicted probabilities by setting index, traversing the forest only once.

    Each setting in `cuts` uses the forest's first `tree_count` trees, truncated at `max_depth`.
    """
    depths = sorted({setting.max_depth for setting in cuts.values()})

    def score_settings(router: TreeRouter) -> np.ndarray:
        sums_by_depth = {depth: np.zeros(router.columns.shape[1]) for depth in depths}
        probabilities = {}
        for tree_count, root in enumerate(forest.roots, 1):
            node_ids = router.reach(forest.nodes, root, depths[0])
            for previous_depth, depth in pairwise([depths[0], *depths]):
                node_ids = walk_on(
                    forest.nodes, router.columns, node_ids, depth - previous_depth
                )
                sums_by_depth[depth] += gather(forest.nodes.value, node_ids)
            for index, setting in cuts.items():
                if setting.tree_count == tree_count:
                    probabilities[index] = (
                        sums_by_depth[setting.max_depth] / tree_count
                    ).clip(0, 1)
        return np.stack([probabilities[index] for index in cuts])

    return dict(
        zip(
            cuts,
            score_distinct_rows(to_bins(matrix, forest.thresholds), score_settings),
        )
    )


def held_out_forest_scores(data: TrainingData, settings: Sequence[Forest]) -> DataFrame:
    """Return out-of-fold scores for every row and setting, following `HELD_OUT_SCORES_SCHEMA`.

    Only one fold's forest is held in memory at a time.
    """
    score_dfs = []
    for covering_setting, group in _covering_settings(settings).items():
        for fold in data.folds:
            scorer = partial(
                probabilities_of_cuts,
                forest=fit_forest(data, covering_setting, fold),
                cuts=group,
            )
            score_dfs.append(materialize(data.score_folds({fold: scorer})))
            del scorer
    return reduce(DataFrame.union, score_dfs) if score_dfs else data.score_held_out({})
