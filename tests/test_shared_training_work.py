"""Tests that concurrently trained models share statistics and do not block one another."""

import numpy as np

from loanloom.models.data import NO_FOLD, training_data
from loanloom.operators import quantiles
from tests.test_tree_models import LABELS, MATRIX, FEATURE_NAMES, make_training_df


def test_bin_thresholds_for_all_folds_are_computed_in_one_scan(spark, monkeypatch):
    scans, original_cells = [], quantiles.cells
    monkeypatch.setattr(
        quantiles, "cells", lambda *args: scans.append(1) or original_cells(*args)
    )
    with training_data(make_training_df(spark, MATRIX, LABELS), FEATURE_NAMES) as data:
        for fold in (NO_FOLD, *data.folds):
            data.fit_rows(fold, None, 32)
    assert len(scans) == 1


def test_histograms_excluding_a_fold_match_histograms_of_remaining_rows(spark):
    df = make_training_df(spark, np.where(MATRIX > 8, np.nan, MATRIX), LABELS)
    histograms_by_fold = quantiles.GroupedHistograms(df, FEATURE_NAMES, "fold_no")
    for fold in (NO_FOLD, 1):
        expected = quantiles.Distribution(
            df.filter(f"fold_no != {fold}"), FEATURE_NAMES
        ).histograms
        assert histograms_by_fold.without(fold) == list(expected.values())
