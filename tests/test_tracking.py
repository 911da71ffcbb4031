"""Test the output and error handling of the experiment tracking, reporting and reproducibility jobs."""

import json

import pandas as pd
import pytest
from loanloom.operators.runs import (
    filter_active_runs,
    select_best_runs,
    paginate_experiments,
    build_nested_runs,
)
from loanloom.plans.evaluation import evaluate_models
from loanloom.plans.tracking import (
    compare_runs_report,
    export_experiments,
    publish_results,
)
from loanloom.sources.tables import load
from tests.support import (
    NOON,
    add_rows,
    read_csv_folder,
    collect_sorted_rows,
    run_reference_sql,
)


def test_report_writes_full_ranking_and_rejects_unknown_experiment(
    spark, data_dir, tmp_path
):
    top_runs_df = compare_runs_report(
        spark, data_dir, str(tmp_path), "model_comparison", top_count=2
    )
    ranking = read_csv_folder(tmp_path / "run_ranking.csv")
    run_count = (
        filter_active_runs(load(spark, data_dir, "runs"))
        .where("experiment_name = 'model_comparison'")
        .count()
    )
    assert ranking.rank_no.tolist() == list(range(1, run_count + 1))
    assert [row[2] for row in collect_sorted_rows(top_runs_df)] == ranking.run_id[
        :2
    ].tolist()
    with pytest.raises(LookupError, match="Unknown experiment"):
        compare_runs_report(spark, data_dir, experiment="it's not there")


def test_model_comparison_is_sorted_by_descending_average_precision(
    spark, data_dir, tmp_path
):
    results_df = evaluate_models(spark, data_dir, str(tmp_path))
    comparison = read_csv_folder(tmp_path / "model_comparison.csv")
    assert len(comparison) == results_df.count()
    assert comparison.average_precision.fillna(-1).is_monotonic_decreasing


def test_export_groups_runs_by_experiment_and_includes_best_run(
    spark, data_dir, tmp_path
):
    export_experiments(spark, data_dir, str(tmp_path))
    exported_df = spark.read.json(str(tmp_path / "experiments.json"))
    expected = run_reference_sql("best_run_per_experiment", data_dir).select(
        ["experiment_name", "run_count", "run_id"]
    )
    assert collect_sorted_rows(
        exported_df.selectExpr("experiment_name", "size(runs)", "best_run.run_id")
    ) == sorted(tuple(row.values()) for row in expected.to_pylist())


def test_large_experiment_is_paginated_without_dropping_runs(spark, data_dir):
    runs_df = load(spark, data_dir, "runs")
    metrics_df = load(spark, data_dir, "run_metrics")
    pages = paginate_experiments(
        build_nested_runs(runs_df, metrics_df),
        select_best_runs(runs_df, metrics_df, "roc_auc"),
        runs_per_page=2,
    ).collect()
    assert sorted(run.run_id for page in pages for run in page.runs) == sorted(
        run.run_id for run in runs_df.collect()
    )
    assert all(len(page.runs) < page.run_count for page in pages if page.run_count > 6)


def test_publish_results_stores_summary_parameters(spark, tmp_path):
    summary = {
        "model_metrics": {"weak": {"roc_auc": 0.6}, "strong": {"roc_auc": 0.8}},
        "data_info": {"output_shape": [10, 2]},
        "feature_info": {"original_features": 20, "selected_features": 15},
    }
    row = {
        "summary_id": 7,
        "study_id": 1,
        "written_at": NOON,
        "summary_json": json.dumps(summary),
    }
    publish_results(
        spark, add_rows(tmp_path, "run_summaries", [row]), str(tmp_path / "out")
    )
    parameters_df = spark.read.parquet(str(tmp_path / "out" / "parameters")).drop(
        "batch", "batch_no"
    )
    assert collect_sorted_rows(parameters_df) == [(7, "10x2", 20, 0, 15, "strong")]
