"""Test random forests and boosted trees against brute-force references, across code paths and on held-out data."""

import numpy as np
import pyarrow as pa
import pytest

from loanloom.fields import ID_COL, LABEL_COL
from loanloom.models import boosting, forest_passes
from loanloom.models.boosting import LEAF_L2_PENALTY, fit_boosting
from loanloom.models.data import NO_FOLD, batch_to_block, training_data
from loanloom.models.forest import fit_forests, held_out_forest_scores
from loanloom.models.forest_growth import Growth, Rules
from loanloom.models.linear import fit_kernel, fit_linear
from loanloom.models.settings import Boosting, Forest, KernelSvm, LinearSvm
from loanloom.models.trees import to_bins, traverse_trees
from loanloom.models.tuning import fit_models
from tests.support import roc_auc, collect_sorted_rows

FEATURE_NAMES = ["a", "b", "noise", "same"]


def sample(size, seed):
    """Generate a synthetic feature matrix, labels and true log-odds.

    Risk increases with `a` and is high when exactly one of `a` and `b` is large (XOR).
    """
    rng = np.random.default_rng(seed)
    matrix = np.column_stack(
        [
            rng.integers(0, 10, size),
            rng.normal(size=size),
            rng.random(size),
            np.ones(size),
        ]
    )
    log_odds = (
        0.3 * matrix[:, 0] + 3 * ((matrix[:, 0] > 6) != (matrix[:, 1] > 0.5)) - 3.5
    )
    return (
        matrix,
        (rng.random(size) < 1 / (1 + np.exp(-log_odds))).astype(int),
        log_odds,
    )


MATRIX, LABELS, _ = sample(3000, seed=1)
FOLDS = 1 + np.arange(len(LABELS)) % 2


def make_training_df(spark, matrix, labels):
    columns = {
        ID_COL: range(len(labels)),
        LABEL_COL: labels,
        "fold_no": 1 + np.arange(len(labels)) % 2,
    }
    return spark.createDataFrame(pa.table(columns | dict(zip(FEATURE_NAMES, matrix.T))))


def collect_binned_rows(data, fit):
    return fit.binned(
        batch_to_block(data.rows.toArrow().combine_chunks().to_batches()[0])
    )


@pytest.fixture(scope="module")
def data(spark):
    with training_data(
        make_training_df(spark, MATRIX, LABELS).coalesce(2), FEATURE_NAMES
    ) as dataset:
        yield dataset


@pytest.fixture
def collected(data, monkeypatch):
    """Record the names of all columns collected to the driver with `toArrow`."""
    column_names, df_class = set(), type(data.rows)
    original_to_arrow = df_class.toArrow
    monkeypatch.setattr(
        df_class,
        "toArrow",
        lambda df: column_names.update(df.columns) or original_to_arrow(df),
    )
    return column_names


@pytest.mark.parametrize("setting", [Forest(60, 7), Boosting(20, 0.2, 3)])
def test_reloaded_tree_model_has_near_optimal_auc(spark, data, tmp_path, setting):
    model = fit_models(data, [setting])[0].saved_copy(
        spark, str(tmp_path / "model.json")
    )
    matrix, labels, true_log_odds = sample(3000, seed=2)
    probs = [
        row[1]
        for row in collect_sorted_rows(
            model.transform(make_training_df(spark, matrix, labels)).select(
                ID_COL, "prob_class_1"
            )
        )
    ]
    assert roc_auc(labels, probs) > roc_auc(labels, true_log_odds) - 0.025
    importances = model.importances()
    assert (
        min(importances["a"], importances["b"])
        > importances["noise"]
        > importances["same"]
        == 0
    )


@pytest.mark.parametrize("setting", [Forest(12, 30), Boosting(4, 0.2, 3)])
def test_trees_do_not_depend_on_partitioning(spark, data, setting):
    with training_data(
        make_training_df(spark, MATRIX, LABELS).repartition(5), FEATURE_NAMES
    ) as repartitioned_data:
        expected, actual = (
            fit_models(dataset, [setting])[0].probability(MATRIX)
            for dataset in (data, repartitioned_data)
        )
    np.testing.assert_array_equal(expected, actual)


def reference_leaf_masks(node_mask, split_masks, residual, hessian, depth):
    """Build one greedy tree by exhaustive split search and return a row mask for each leaf."""

    def score_node(mask):
        return residual[mask].sum() ** 2 / (hessian[mask].sum() + LEAF_L2_PENALTY)

    splits = [
        (node_mask & mask, node_mask & ~mask)
        for mask in split_masks
        if depth and 0 < (node_mask & mask).sum() < node_mask.sum()
    ]
    gains = [
        score_node(left) + score_node(right) - score_node(node_mask)
        for left, right in splits
    ]
    if max(gains, default=0) <= 1e-12:
        return [node_mask]
    best_split = splits[np.argmax(np.round(gains, 9))]
    return [
        leaf
        for child_mask in best_split
        for leaf in reference_leaf_masks(
            child_mask, split_masks, residual, hessian, depth - 1
        )
    ]


@pytest.mark.parametrize("depth", [1, 3, 5])
def test_each_boosted_tree_matches_reference_implementation(data, depth):
    matrix = MATRIX[FOLDS != 1]
    labels = LABELS[FOLDS != 1]
    model, prefix_model = fit_boosting(
        data, [(Boosting(12, 0.2, depth), 1), (Boosting(4, 0.2, depth), 1)]
    )
    split_masks = [
        matrix[:, feature] <= threshold
        for feature, thresholds in enumerate(model.thresholds)
        for threshold in thresholds
    ]
    log_odds = np.full(len(labels), np.log(labels.mean() / (1 - labels.mean())))
    staged_probs = []
    for leaf_ids in traverse_trees(
        model.nodes, to_bins(matrix, model.thresholds), model.roots, depth
    ):
        staged_probs.append(1 / (1 + np.exp(-log_odds)))
        residual = labels - staged_probs[-1]
        hessian = staged_probs[-1] * (1 - staged_probs[-1])
        for leaf in reference_leaf_masks(
            np.ones(len(labels), bool), split_masks, residual, hessian, depth
        ):
            np.testing.assert_array_equal(leaf_ids == leaf_ids[leaf][0], leaf)
            log_odds[leaf] += (
                0.2 * residual[leaf].sum() / (hessian[leaf].sum() + LEAF_L2_PENALTY)
            )
    np.testing.assert_allclose(
        model.probability(matrix), 1 / (1 + np.exp(-log_odds)), atol=1e-5
    )
    np.testing.assert_allclose(
        prefix_model.probability(matrix), staged_probs[4], atol=1e-5
    )


def test_distributed_boosting_matches_single_task_boosting(data, monkeypatch):
    monkeypatch.setattr(boosting, "PASSES_PER_CHECKPOINT", 7)
    fit_specs = [
        (Boosting(3, 0.2, 5), 1),
        (Boosting(4, 0.3, 3), 2),
        (Boosting(2, 0.1, 3, max_fit_rows=500), NO_FOLD),
    ]
    for single_task, distributed in zip(
        fit_boosting(data, fit_specs),
        fit_boosting(data, fit_specs, rows_per_task=100),
        strict=True,
    ):
        np.testing.assert_equal(tuple(single_task.nodes), tuple(distributed.nodes))


def test_forest_trees_have_distinct_samples_and_roots(data):
    (model,) = fit_models(data, [Forest(200, 2)])
    feature, split_bin, left, value = (array[model.roots] for array in model.nodes)
    assert len(set(zip(feature, split_bin, value, model.nodes.value[left]))) == 200
    # Two of the four features are sampled, so one root in six can only split on `noise`.
    assert 20 < (feature == FEATURE_NAMES.index("noise")).sum() < 50


def test_grid_search_scores_match_separately_fitted_forests(data):
    settings = [Forest(30, 9), Forest(10, 3)]
    scores_df = held_out_forest_scores(data, settings).filter("fold_no = 1")
    actual = np.array(
        [
            row[2]
            for row in collect_sorted_rows(
                scores_df.select("setting_no", ID_COL, "prob_class_1")
            )
        ]
    ).reshape(2, -1)
    reference_models = fit_forests(data, [(setting, 1) for setting in settings])
    np.testing.assert_allclose(
        actual,
        [model.probability(MATRIX[FOLDS == 1]) for model in reference_models],
        atol=1e-9,
    )
    assert roc_auc(LABELS[FOLDS == 1], actual[0]) > 0.8


@pytest.mark.parametrize(
    ("fit", "setting"),
    [
        (fit_forests, Forest(12, 6)),
        (fit_boosting, Boosting(5)),
        (fit_kernel, KernelSvm()),
        (fit_linear, LinearSvm()),
    ],
)
def test_held_out_labels_and_features_do_not_leak_into_model(spark, data, fit, setting):
    perturbed_df = make_training_df(
        spark,
        MATRIX + 2.5 * (FOLDS == 1)[:, None],
        np.where(FOLDS == 1, 1 - LABELS, LABELS),
    )
    with training_data(perturbed_df.coalesce(2), FEATURE_NAMES) as perturbed_data:
        probs, perturbed_probs = (
            fit(dataset, [(setting, 1)])[0].probability(MATRIX)
            for dataset in (data, perturbed_data)
        )
    np.testing.assert_allclose(probs, perturbed_probs, atol=1e-9)
    if not isinstance(setting, Forest):
        assert probs[FOLDS != 1].mean() == pytest.approx(
            LABELS[FOLDS != 1].mean(), abs=0.01
        )


def test_row_limit_yields_stratified_sample_of_exact_size(data):
    rows = collect_binned_rows(data, data.fit_rows(1, 400, max_bins=4))
    assert (len(rows.labels), rows.labels.sum()) == (
        400,
        round(400 * LABELS[FOLDS != 1].mean()),
    )
    assert rows.bins.max() == 3
    (model,) = fit_models(data, [Forest(5, max_fit_rows=50)])
    assert len(model.nodes.left) < 5 * 2 * 50


@pytest.mark.parametrize("setting", [Forest(12, 30), Forest(3, 1)])
def test_distributed_forest_matches_local_fit_without_collecting_rows(
    data, collected, monkeypatch, setting
):
    monkeypatch.setattr(forest_passes, "ROWS_PER_TASK", 1000)
    (model,) = fit_models(data, [setting])
    assert collected and "bins" not in collected
    fit = data.fit_rows(NO_FOLD, None, setting.max_bins)
    tree_ids = np.arange(setting.tree_count)
    rows = collect_binned_rows(data, fit)
    local_forest = Growth(Rules.of(setting, fit, data.seed), tree_ids).finish(rows)
    actual = model.nodes.value[
        traverse_trees(model.nodes, rows.bins, model.roots, model.depth)
    ]
    np.testing.assert_array_equal(
        actual,
        local_forest.nodes.value[
            traverse_trees(local_forest.nodes, rows.bins, tree_ids, local_forest.depth)
        ],
    )
    np.testing.assert_allclose(model.gains, local_forest.gains, rtol=1e-9)
    assert len(model.nodes.left) == len(local_forest.nodes.left)


def test_boosting_does_not_collect_small_table_to_driver(data, collected):
    (model,) = fit_models(data, [Boosting(2, 0.2, 2)])
    assert len(model.roots) == 2
    assert collected and "bins" not in collected


def test_forest_respects_minimum_leaf_size(data):
    (model,) = fit_models(data, [Forest(12, 30, min_leaf_rows=200)])
    leaf_ids = traverse_trees(
        model.nodes, to_bins(MATRIX, model.thresholds), model.roots, model.depth
    )
    assert np.unique(leaf_ids, return_counts=True)[1].min() > 150
