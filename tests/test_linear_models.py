"""Tests that linear and kernel models converge to the optimum of their objective functions."""

import numpy as np
import pyarrow as pa
import pytest

from loanloom.fields import FEATURES, ID_COL, LABEL_COL
from loanloom.models.data import training_data
from loanloom.models.settings import KernelSvm, LinearSvm, Logistic
from loanloom.models.tuning import fit_models
from loanloom.runtime import create_small_table
from loanloom.sources.tables import load
from tests.support import roc_auc


def build_design_matrix(input_pdf, train_pdf):
    matrix, train_matrix = (
        pdf[list(FEATURES)].to_numpy(float) for pdf in (input_pdf, train_pdf)
    )
    return np.insert(
        (matrix - train_matrix.mean(axis=0)) / train_matrix.std(axis=0), 0, 1, axis=1
    )


def compute_balanced_weights(labels):
    return len(labels) / (2 * np.bincount(labels)[labels])


def reference_logistic_probabilities(train_pdf, test_pdf):
    """Fit class-balanced, L2-regularised logistic regression by gradient descent and score ``test_pdf``."""
    design_matrix = build_design_matrix(train_pdf, train_pdf)
    labels = train_pdf[LABEL_COL].to_numpy()
    coefficients = np.zeros(design_matrix.shape[1])
    weights = compute_balanced_weights(labels)
    for _ in range(1500):
        errors = weights * (1 / (1 + np.exp(-design_matrix @ coefficients)) - labels)
        coefficients -= (
            (errors @ design_matrix + np.append(0, coefficients[1:])) * 2 / len(labels)
        )
    return 1 / (1 + np.exp(-build_design_matrix(test_pdf, train_pdf) @ coefficients))


def test_l1_logistic_regression_satisfies_optimality_conditions(
    training_table, training_frame
):
    with training_data(training_table, FEATURES) as data:
        (model,) = fit_models(data, [Logistic(0.03, "l1")])
    design_matrix = build_design_matrix(training_frame, training_frame)
    labels = training_frame[LABEL_COL].to_numpy()
    coefficients = np.array([model.intercept, *model.coefficients])
    gradient = (
        0.03
        * (
            compute_balanced_weights(labels)
            * (1 / (1 + np.exp(-design_matrix @ coefficients)) - labels)
        )
        @ design_matrix
    )
    nonzero_indices = np.flatnonzero(coefficients[1:]) + 1
    assert 0 < len(nonzero_indices) < len(FEATURES)
    assert gradient[0] == pytest.approx(0, abs=1e-6)
    np.testing.assert_allclose(
        gradient[nonzero_indices], -np.sign(coefficients[nonzero_indices]), atol=1e-6
    )
    assert np.abs(gradient).max() <= 1 + 1e-6


def test_linear_svm_finds_max_margin_with_constant_and_null_features(spark):
    rows = [
        (row_id, x, 0.1, None, int(x > 0))
        for row_id, x in enumerate([-1.0, -1.0, 1.0, 1.0])
    ]
    df = create_small_table(
        spark,
        rows,
        f"{ID_COL} bigint, x double, same double, empty double, {LABEL_COL} int",
    )
    with training_data(df, ["x", "same", "empty"]) as data:
        (model,) = fit_models(data, [LinearSvm(10.0)])
    assert [model.intercept, *model.coefficients] == pytest.approx(
        [0, 1, 0, 0], abs=0.002
    )


def test_rbf_kernel_outperforms_linear_model_on_circular_boundary(spark):
    points = np.random.default_rng(1).normal(size=(3000, 2))
    labels = (np.hypot(*points.T) > 1.4).astype(int)
    table = pa.table(
        {
            ID_COL: range(2000),
            "x": points[:2000, 0],
            "y": points[:2000, 1],
            LABEL_COL: labels[:2000],
        }
    )
    with training_data(spark.createDataFrame(table), ["x", "y"]) as data:
        (kernel_model,), (linear_model,) = fit_models(data, [KernelSvm()]), fit_models(
            data, [Logistic()]
        )
    assert (
        (kernel_model.probability(points[2000:]) > 0.5) == labels[2000:]
    ).mean() > 0.97
    assert roc_auc(labels[2000:], linear_model.probability(points[2000:])) < 0.6
