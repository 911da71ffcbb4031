"""Tests that boosting does not repeat per-row work on every pass."""

import numpy as np

from loanloom.models import boosting
from loanloom.models.boosting import fit_boosting
from loanloom.models.data import NO_FOLD, training_data
from loanloom.models.settings import Boosting
from tests.support import track_binned_rows
from tests.test_tree_models import LABELS, MATRIX, FEATURE_NAMES, make_training_df


def test_boosting_bins_each_row_once(spark, monkeypatch):
    binned_count = track_binned_rows(spark, monkeypatch)
    with training_data(
        make_training_df(spark, MATRIX, LABELS).coalesce(2), FEATURE_NAMES
    ) as data:
        fit_boosting(data, [(Boosting(3), NO_FOLD)])
    assert binned_count.value == len(LABELS)


def test_binned_rows_are_reused_across_hyperparameters_within_fold(spark, monkeypatch):
    binned_count = track_binned_rows(spark, monkeypatch)
    with training_data(
        make_training_df(spark, MATRIX, LABELS).coalesce(2), FEATURE_NAMES
    ) as data:
        fit_boosting(
            data,
            [
                (Boosting(2, 0.1, depth), fold)
                for depth in (1, 2)
                for fold in data.folds
            ],
        )
    assert binned_count.value == len(data.folds) * len(LABELS)


def test_duplicate_rows_are_processed_once_and_weighted_by_count(spark, monkeypatch):
    row_counts = spark.sparkContext.accumulator(0j)
    original_gradients = boosting._gradients

    def spy_gradients(labels, copies, *args):
        row_counts.add(complex(len(labels), copies.sum()))
        return original_gradients(labels, copies, *args)

    monkeypatch.setattr(boosting, "_gradients", spy_gradients)
    matrix = (MATRIX > 0.5).astype(float)
    with training_data(
        make_training_df(spark, matrix, LABELS).repartition(3), FEATURE_NAMES
    ) as data:
        fit_boosting(data, [(Boosting(1, max_depth=1), NO_FOLD)], rows_per_task=1000)
    assert row_counts.value == complex(
        len(np.unique(np.column_stack([matrix, LABELS]), axis=0)), len(LABELS)
    )


def test_checkpoint_interval_does_not_change_trees(spark, monkeypatch):
    fit_specs = [(Boosting(5, 0.3, 2), 1), (Boosting(2, 0.1, 3), 2)]
    with training_data(
        make_training_df(spark, MATRIX, LABELS).coalesce(2), FEATURE_NAMES
    ) as data:
        expected = fit_boosting(data, fit_specs)
        monkeypatch.setattr(boosting, "PASSES_PER_CHECKPOINT", 3)
        monkeypatch.setattr(boosting, "CHECKPOINTS_PER_LINEAGE", 2)
        actual = fit_boosting(data, fit_specs)
    np.testing.assert_equal(
        [tuple(model.nodes) for model in actual],
        [tuple(model.nodes) for model in expected],
    )
