"""Tests that a single forest traversal scores all of its sub-forests."""

from dataclasses import replace

import numpy as np

from loanloom.models.data import NO_FOLD, training_data
from loanloom.models.forest import fit_forest, probabilities_of_cuts
from loanloom.models.settings import Forest, expand_grid
from tests.support import track_binned_rows
from tests.test_tree_models import LABELS, MATRIX, FEATURE_NAMES, make_training_df


def test_single_traversal_scores_every_tree_count_and_depth(spark):
    with training_data(
        make_training_df(spark, MATRIX, LABELS).coalesce(2), FEATURE_NAMES
    ) as data:
        forest = fit_forest(data, Forest(6, 30), NO_FOLD)
    param_grid = dict(
        enumerate(
            expand_grid(Forest(), {"tree_count": (6, 2), "max_depth": (8, 30, 3)})
        )
    )
    actual = probabilities_of_cuts(MATRIX, forest, param_grid)
    for idx, params in param_grid.items():
        sub_forest = replace(
            forest, roots=forest.roots[: params.tree_count], depth=params.max_depth
        )
        np.testing.assert_allclose(
            actual[idx], sub_forest.probability(MATRIX), atol=1e-12
        )


def test_subsampled_forest_bins_each_row_once(spark, monkeypatch):
    binned_count = track_binned_rows(spark, monkeypatch)
    with training_data(
        make_training_df(spark, MATRIX, LABELS).coalesce(2), FEATURE_NAMES
    ) as data:
        fit_forest(data, Forest(4, 8, max_fit_rows=300), NO_FOLD)
    assert binned_count.value == len(LABELS)
