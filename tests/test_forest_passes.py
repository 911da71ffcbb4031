"""Tests for bit-packed feature bundles and tree traversal in random forest training."""

import numpy as np
import pytest

from loanloom.models.bundles import Bundles
from loanloom.models.data import NO_FOLD, BinnedBlock, FitRows
from loanloom.models.forest_growth import Growth, Rules
from loanloom.models.settings import Forest
from loanloom.models.trees import reach, traverse_trees


@pytest.mark.parametrize(
    ("bin_counts", "size"),
    [([1], 1), ([256, 1, 256], 2), ([2] * 16, 2), ([3, 32, 5, 8, 17], 2)],
)
def test_bundle_encoding_is_compact_and_round_trips(bin_counts, size):
    bins = (
        np.random.default_rng(1)
        .integers(0, bin_counts, (3000, len(bin_counts)))
        .astype(np.uint8)
    )
    bundles = Bundles.of(np.array(bin_counts))
    assert bundles.encode(bins).nbytes == size * len(bins)
    np.testing.assert_array_equal(bundles.columns(bundles.encode(bins)), bins.T)


@pytest.mark.parametrize("row_count", [0, 1, 5000, 40_000])
def test_columnar_traversal_matches_row_wise_traversal(row_count):
    rng = np.random.default_rng(2)
    bins = rng.integers(0, 9, (40_000, 5), np.uint8)
    labels = rng.integers(0, 2, 2000)
    rules = Rules.of(
        Forest(2),
        FitRows(NO_FOLD, None, np.bincount(labels), [np.arange(8)] * 5),
        seed=1,
    )
    nodes = (
        Growth(rules, np.arange(2))
        .finish(BinnedBlock(np.arange(2000), labels, bins[:2000]))
        .nodes
    )
    for steps in (0, 1, 6, 9, 30):
        expected = traverse_trees(nodes, bins[:row_count], np.array([1]), steps)[0]
        np.testing.assert_array_equal(
            reach(nodes, bins[:row_count].T.copy(), 1, steps), expected
        )
