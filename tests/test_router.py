"""Tests that bitset-based tree routing reaches the same nodes as row-wise traversal."""

import numpy as np
import pytest

from loanloom.models.trees import TreeRouter, leaves, traverse_trees


def make_random_tree(split_count, seed=0):
    rng = np.random.default_rng(seed)
    nodes = leaves(1 + 2 * split_count)
    leaf_ids = [0]
    for left in range(1, 2 * split_count, 2):
        node = leaf_ids.pop(rng.integers(len(leaf_ids)))
        nodes.feature[node], nodes.cut[node], nodes.left[node] = (
            rng.integers(6),
            rng.integers(5),
            left,
        )
        leaf_ids += [left, left + 1]
    return nodes._replace(value=rng.random(len(nodes.left)))


@pytest.mark.parametrize("row_count", [0, 1, 64, 1001])
@pytest.mark.parametrize("steps", [1, 3, 8, 9, 30])
def test_router_matches_row_wise_traversal(row_count, steps):
    bins = np.random.default_rng(1).integers(0, 5, (row_count, 6), np.uint8)
    router = TreeRouter(np.ascontiguousarray(bins.T))
    row_indices = np.arange(0, row_count, 3)
    for tree in (make_random_tree(0), make_random_tree(4), make_random_tree(900)):
        (expected,) = traverse_trees(tree, bins, np.zeros(1, np.intp), steps)
        np.testing.assert_array_equal(router.reach(tree, 0, steps), expected)
        np.testing.assert_array_equal(
            router.values(tree, 0, steps, row_indices),
            tree.value[expected[row_indices]],
        )
