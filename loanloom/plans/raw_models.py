"""Training and drift-triggered retraining of end-to-end model pipelines that score raw input."""

import time
from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from loanloom.fields import ID_COL, LABEL_COL, SEED, STANDARD_FIELDS, Fields
from loanloom.models.preparation import FEATURE_COUNT, FeatureConfig, fit_raw_model
from loanloom.models.settings import Logistic, build_setting
from loanloom.models.trees import TreeClassifier
from loanloom.operators.metrics import collect_metrics_by_group, with_prediction
from loanloom.operators.outcomes import label_applications
from loanloom.operators.profiling import label_balance
from loanloom.operators.sampling import (
    TEST_FRACTION,
    assign_split,
    get_test_rows,
    get_train_rows,
)
from loanloom.operators.selection import Ranking
from loanloom.plans.inputs import (
    LIVE_MODEL,
    load_clean_feed,
    load_labelled_history,
    load_linear_terms,
)
from loanloom.plans.monitoring import weekly_drift_monitor
from loanloom.plans.scoring import score_with_saved_model
from loanloom.runtime import run_concurrently, materialize
from loanloom.sources.ledger import Run, log_runs
from loanloom.sources.output import Output
from loanloom.sources.snapshots import timestamp_version
from loanloom.sources.tables import load

MIN_ROWS_PER_LABEL = 5


def train_from_raw(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    kind: str = "logistic",
    test_share: float = TEST_FRACTION,
    feature_count: int = FEATURE_COUNT,
    selection: str = "mutual_info",
    component_count: int | None = None,
    seed: int = SEED,
    hyperparameters: Mapping | None = None,
    feature_switches: Mapping | None = None,
    experiment: str = "raw_models",
    fields: Fields = STANDARD_FIELDS,
) -> DataFrame:
    """Train an end-to-end model pipeline, fitting all preprocessing on the training split.

    The pipeline is saved as a single model.json file for `score_with_saved_model`. Returns the
    reloaded model's scores for every labelled application. `feature_switches` holds additional
    `FeatureConfig` options, such as {"ratios": false}.
    """
    model_config = build_setting(kind, **(hyperparameters or {}))
    start_time = time.monotonic()
    feature_options = {
        "standardise": True,
        "component_count": component_count,
        **(feature_switches or {}),
    }
    feature_config = FeatureConfig(feature_count, selection, **feature_options)
    output = Output.of_job(spark, output_dir, "raw_model")
    split_df = assign_split(
        materialize(load_labelled_history(spark, data_dir, fields=fields)),
        test_share,
        seed,
    )
    fitted_model = fit_raw_model(
        get_train_rows(split_df), model_config, feature_config, seed, fields
    )
    model = fitted_model.saved_copy(spark, output.path("model.json"))
    scored_df = with_prediction(model.transform(split_df)).select(
        ID_COL, "split_name", LABEL_COL, "prob_class_1", "prediction"
    )
    predictions_df = output.table("predictions.parquet", scored_df)

    metrics_by_split = collect_metrics_by_group(predictions_df, "split_name")
    metrics = {
        f"{split}_{name}": value
        for split, values in metrics_by_split.items()
        for name, value in values.items()
    }
    params = (
        asdict(model_config)
        | asdict(feature_config)
        | {"test_share": test_share, "seed": seed}
    )
    log_runs(
        spark,
        output.ledger_dir,
        experiment,
        [Run(kind, params, metrics, time.monotonic() - start_time)],
    )
    classifier = model.steps[-1]
    summary = {
        "model_kind": kind,
        "params": params,
        "metrics": metrics_by_split,
        "features": classifier.features,
    }
    if isinstance(classifier, TreeClassifier):
        summary["most_important_features"] = dict(
            list(Ranking.of(classifier.importances()).scores.items())[:10]
        )
    output.document("run_summary", summary)
    return predictions_df


def train_and_score_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    kind: str = "logistic",
    threshold: float = 0.5,
) -> DataFrame:
    """Train an end-to-end pipeline on historical data and score new applications with the saved model."""
    output = Output.of_job(spark, output_dir, "fresh_scores")
    train_from_raw(spark, data_dir, output.path("training"), kind)
    model_path = output.path("training/model.json")
    return score_with_saved_model(
        spark, data_dir, model_path, output.path("scoring"), threshold
    )


def retrain_on_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = LIVE_MODEL,
    seed: int = SEED,
) -> DataFrame:
    """Retrain on labelled new applications if any week shows severe drift, and compare the old and new models.

    The retrained model is saved as a new version; the stored model and earlier versions are preserved.
    """
    output = Output.of_job(spark, output_dir, "retraining")

    def has_severe_drift() -> bool:
        return (
            not weekly_drift_monitor(spark, data_dir, output.path("monitoring"))
            .filter("severity = 'high'")
            .isEmpty()
        )

    def split_recent_loans() -> tuple[DataFrame, bool]:
        loans_df = label_applications(
            load_clean_feed(spark, data_dir), load(spark, data_dir, "loan_outcomes")
        )
        scored_df = load_linear_terms(spark, data_dir, model_name).score(loans_df)
        recent_df = materialize(
            scored_df.selectExpr(*loans_df.columns, "prob_class_1 AS old_prob")
        )
        eligible_labels = (
            label_balance(recent_df)
            .filter(f"row_count >= {MIN_ROWS_PER_LABEL}")
            .collect()
        )
        return assign_split(recent_df, seed=seed), len(eligible_labels) == 2

    drift_detected, (split_df, has_enough_rows) = run_concurrently(
        spark, has_severe_drift, split_recent_loans
    )
    should_retrain = drift_detected and has_enough_rows
    version = timestamp_version()
    if should_retrain:
        model = fit_raw_model(
            get_train_rows(split_df), Logistic(), FeatureConfig(standardise=True), seed
        )
        split_df = model.saved_copy(
            spark, output.path(f"models/{model_name}/{version}/model.json")
        ).transform(split_df)
    new_prob_col = "prob_class_1" if should_retrain else "old_prob"
    scores_df = split_df.selectExpr(
        ID_COL,
        LABEL_COL,
        "split_name",
        f"{should_retrain} AS retrained",
        "old_prob",
        f"{new_prob_col} AS new_prob",
    )
    scores_df = output.table("scores.parquet", scores_df)

    unpivot_expr = "stack(2, 'old', old_prob, 'new', new_prob) AS (model, prob_class_1)"
    test_scores_df = get_test_rows(scores_df).selectExpr(LABEL_COL, unpivot_expr)
    comparison = {
        "new_version": version if should_retrain else None,
        "test_metrics": collect_metrics_by_group(test_scores_df, "model"),
    }
    output.document(
        "comparison",
        {"severe_drift": drift_detected, "retrained": should_retrain} | comparison,
    )
    return scores_df
