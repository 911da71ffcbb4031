"""Tests that warm-starting from a pilot sample converges to the full-data optimum in fewer full passes."""

import numpy as np
import pytest

from loanloom.models.data import TrainingData, training_data
from loanloom.models.linear import fit_kernel, fit_linear
from loanloom.models.settings import KernelSvm, Logistic
from tests.test_tree_models import FEATURE_NAMES, sample, make_training_df


@pytest.mark.parametrize(
    ("fit", "settings", "mean_error"),
    [
        (fit_linear, [Logistic(), Logistic(0.1, "l1")], 1e-8),
        (
            fit_kernel,
            [KernelSvm(0.1, landmark_count=16), KernelSvm(landmark_count=16)],
            0.005,
        ),
    ],
)
def test_warm_start_converges_to_same_model_in_fewer_passes(
    spark, monkeypatch, fit, settings, mean_error
):
    (matrix, labels, _), passes, original_sum = (
        sample(20_000, seed=3),
        [],
        TrainingData.sum,
    )
    monkeypatch.setattr(
        TrainingData,
        "sum",
        lambda data, aggregate_fn: passes.append(1) or original_sum(data, aggregate_fn),
    )

    def predict_and_count_passes(data):
        passes.clear()
        return np.array(
            [
                model.probability(matrix)
                for model in fit(data, [(config, 1) for config in settings])
            ]
        ), len(passes)

    with training_data(make_training_df(spark, matrix, labels), FEATURE_NAMES) as data:
        cold_start_probs, cold_start_passes = predict_and_count_passes(data)
        monkeypatch.setattr("loanloom.models.data.PILOT_ROWS_PER_LABEL", 1200)
        warm_start_probs, warm_start_passes = predict_and_count_passes(data)
    assert np.abs(warm_start_probs - cold_start_probs).mean(axis=1).max() < mean_error
    assert warm_start_passes < cold_start_passes
