"""Test the training jobs end to end: held-out performance, reporting consistency and resuming runs."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from loanloom.fields import ID_COL, LABEL_COL
from loanloom.operators.steps import load_step
from loanloom.plans.raw_models import (
    retrain_on_drift,
    train_and_score_feed,
    train_from_raw,
)
from loanloom.plans.scoring import (
    explain_linear_scores,
    explain_local_surrogates,
    explain_tree_scores,
    score_with_saved_model,
)
from loanloom.plans.tracking import compare_runs_report
from loanloom.sources.formats import from_records
from loanloom.sources.tables import load
from tests.support import (
    add_rows,
    average_precision,
    read_json,
    roc_auc,
    read_sample_table,
    run_reference_sql,
)


def to_sorted_pandas(df):
    return df.toArrow().to_pandas().sort_values(ID_COL, ignore_index=True)


def held_out(scores, score_col="prob_class_1"):
    test_rows = scores[scores.split_name == "test"]
    return test_rows[LABEL_COL], test_rows[score_col]


def test_train_from_raw_has_no_test_set_leakage(spark, data_dir, tmp_path):
    scores = to_sorted_pandas(train_from_raw(spark, data_dir, str(tmp_path / "out")))
    summary = read_json(tmp_path / "out" / "run_summary.json")
    assert summary["metrics"]["test"]["roc_auc"] == pytest.approx(
        roc_auc(*held_out(scores))
    )
    assert (
        min(split_metrics["roc_auc"] for split_metrics in summary["metrics"].values())
        > 0.7
    )

    raw = read_sample_table("applications")
    is_test = pc.is_in(
        raw[ID_COL], pa.array(scores[ID_COL][scores.split_name == "test"])
    )
    for name, value in (("hoehe", "77777"), ("laufkont", "1")):
        raw = raw.set_column(
            raw.column_names.index(name), name, pc.if_else(is_test, value, raw[name])
        )
    perturbed_scores = to_sorted_pandas(
        train_from_raw(spark, add_rows(tmp_path / "data", "applications", raw))
    )
    is_train = scores.split_name == "train"
    np.testing.assert_allclose(
        perturbed_scores.prob_class_1[is_train],
        scores.prob_class_1[is_train],
        rtol=1e-9,
    )

    unseen_df = from_records(
        spark, [{"hoehe": " 1500 ", "laufkont": 99}, {"hoehe": 1500.0}]
    )
    first, second = (
        load_step(spark, str(tmp_path / "out" / "model.json"))
        .transform(unseen_df)
        .collect()
    )
    assert 0 < first.prob_class_1 == second.prob_class_1 < 1


def test_saved_tree_model_scores_raw_feed_and_supports_explanations(
    spark, data_dir, tmp_path
):
    scores = to_sorted_pandas(
        train_and_score_feed(spark, data_dir, str(tmp_path), "random_forest")
    )
    labels = (
        run_reference_sql("merge_outcomes", data_dir)
        .to_pandas()
        .sort_values(ID_COL, ignore_index=True)
    )
    assert scores[ID_COL].tolist() == labels[ID_COL].tolist()
    assert roc_auc(labels[LABEL_COL], scores.prob_class_1) > 0.65
    important_features = read_json(tmp_path / "training" / "run_summary.json")[
        "most_important_features"
    ]
    explanations = to_sorted_pandas(
        explain_local_surrogates(
            spark, data_dir, str(tmp_path / "training" / "model.json"), 100
        )
    )
    assert len(important_features) == 10
    assert (
        explanations.top_features.str.split(",").str[0].mode()[0] in important_features
    )
    np.testing.assert_allclose(explanations.prob_class_1, scores.prob_class_1)
    with pytest.raises(ValueError, match="Unknown model kind"):
        train_from_raw(spark, data_dir, kind="crystal_ball")


@pytest.mark.parametrize(
    ("explain", "kind", "values"),
    [
        (explain_tree_scores, "gradient_boosting", {"tree_count": 6, "max_depth": 12}),
        (explain_linear_scores, "svm", {}),
    ],
)
def test_saved_model_contributions_sum_to_log_odds(
    spark, data_dir, tmp_path, explain, kind, values
):
    train_from_raw(spark, data_dir, str(tmp_path), kind, hyperparameters=values)
    probs = to_sorted_pandas(
        score_with_saved_model(spark, data_dir, str(tmp_path / "model.json"))
    ).prob_class_1
    contributions = to_sorted_pandas(
        explain(spark, data_dir, model_path=str(tmp_path / "model.json"))
    ).drop(columns=ID_COL)
    np.testing.assert_allclose(
        contributions.sum(axis=1), np.log(probs / (1 - probs)), atol=1e-9
    )
    np.testing.assert_allclose(
        contributions.drop(columns="base_value").mean(), 0, atol=1e-9
    )


@pytest.mark.parametrize("has_drifted", [False, True])
def test_retrains_only_after_severe_drift(spark, tmp_path, has_drifted):
    for table_name in ("new_applications", "loan_outcomes", "model_terms"):
        add_rows(tmp_path, table_name, read_sample_table(table_name))
    baseline = read_sample_table("applications" if has_drifted else "new_applications")
    scores = to_sorted_pandas(
        retrain_on_drift(
            spark, add_rows(tmp_path, "applications", baseline), str(tmp_path / "out")
        )
    )
    assert set(scores.retrained) == {has_drifted}
    assert scores.new_prob.equals(scores.old_prob) != has_drifted
    assert (
        len(list((tmp_path / "out").glob("models/best_model/v*/model.json")))
        == has_drifted
    )
    test_metrics = read_json(tmp_path / "out" / "comparison.json")["test_metrics"]
    for version in ("old", "new"):
        assert test_metrics[version]["roc_auc"] == pytest.approx(
            roc_auc(*held_out(scores, f"{version}_prob"))
        )
