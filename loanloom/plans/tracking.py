"""Experiment tracking jobs that update and query the run ledger and the artefact store."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.sql import literal
from loanloom.operators.artefacts import get_latest_model_files, get_model_versions
from loanloom.operators.cleaning import parse_numbers
from loanloom.operators.columns import (
    get_existing_columns,
    require_columns,
    strip_prefixes,
)
from loanloom.operators.runs import (
    RANKING_METRICS,
    filter_active_runs,
    select_best_runs,
    paginate_experiments,
    latest_metrics,
    build_nested_runs,
    rank_runs,
)
from loanloom.operators.summaries import (
    summary_metrics,
    summary_parameters,
    unreadable_summaries,
)
from loanloom.plans.inputs import load_run_summaries
from loanloom.runtime import cached, run_concurrently, materialize
from loanloom.sources.formats import read_table
from loanloom.sources.merged import MergeOnReadTable, upsert_rows
from loanloom.sources.output import Output
from loanloom.sources.tables import load, resolve_table_path


def latest_run_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a batch of the append-only metric log into the table of each run's latest metrics."""
    metrics_df = load(spark, data_dir, "run_metrics")
    path = Output.of_job(spark, output_dir, "current_metrics").path("current_metrics")
    table = MergeOnReadTable(
        spark, path, latest_metrics(metrics_df).schema, latest_metrics
    )
    table.upsert(metrics_df)
    return table.read()


def best_run_per_experiment(
    spark: SparkSession, data_dir: str, metric: str = "roc_auc"
) -> DataFrame:
    """Find each experiment's active run with the highest current value of `metric`."""
    return select_best_runs(
        filter_active_runs(load(spark, data_dir, "runs")),
        load(spark, data_dir, "run_metrics"),
        metric,
    )


def compare_runs_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    experiment: str | None = None,
    top_count: int = 5,
) -> DataFrame:
    """Rank the active runs of one or all experiments by `pr_auc`, write the ranking and return the top runs."""
    runs_df = load(spark, data_dir, "runs")
    if experiment is not None:
        runs_df = runs_df.filter(f"experiment_name = {literal(experiment)}")
        if runs_df.isEmpty():
            raise LookupError(f"Unknown experiment {experiment!r}")
    ranked_df = materialize(
        rank_runs(filter_active_runs(runs_df), load(spark, data_dir, "run_metrics"))
    )
    output = Output.of_job(spark, output_dir, "run_comparison")
    output.table(
        "run_ranking.csv", ranked_df.orderBy("experiment_name", "rank_no"), "csv"
    )
    return ranked_df.filter(f"rank_no <= {int(top_count)}")


def rank_exported_runs(
    spark: SparkSession, data_dir: str, top_count: int = 5
) -> DataFrame:
    """Return the top runs by `pr_auc` from `run_export`, a wide tracking export with columns like metrics.pr_auc."""
    export_df = read_table(spark, resolve_table_path(spark, data_dir, "run_export"))
    runs_df = require_columns(strip_prefixes(export_df), "run_id", "pr_auc")
    metrics_df = parse_numbers(
        runs_df.select(
            *get_existing_columns(runs_df, ["run_id", "model_name", *RANKING_METRICS])
        ),
        RANKING_METRICS,
    )
    return metrics_df.orderBy(F.desc_nulls_last("pr_auc"), "run_id").limit(top_count)


def export_experiments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    metric: str = "roc_auc",
) -> DataFrame:
    """Export every active run with its metrics, parameters and tags.

    The JSON output groups runs by experiment and identifies each experiment's best run by `metric`.
    """
    runs_df = filter_active_runs(load(spark, data_dir, "runs"))
    metrics_df = load(spark, data_dir, "run_metrics")
    nested_df, best_df = run_concurrently(
        spark,
        partial(materialize, build_nested_runs(runs_df, metrics_df)),
        partial(materialize, select_best_runs(runs_df, metrics_df, metric)),
    )
    Output.of_job(spark, output_dir, "export").table(
        "experiments.json", paginate_experiments(nested_df, best_df), "json"
    )
    return nested_df


def publish_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert metrics and parameters from the run summaries into a ledger and return its metrics table."""
    output = Output.of_job(spark, output_dir, "published")
    metric_key_cols = ["summary_id", "model_name", "metric_name"]
    with cached(load_run_summaries(spark, data_dir)) as summaries_df:
        return run_concurrently(
            spark,
            lambda: upsert_rows(
                output.path("metrics"), summary_metrics(summaries_df), metric_key_cols
            ),
            lambda: upsert_rows(
                output.path("parameters"),
                summary_parameters(summaries_df),
                ["summary_id"],
            ),
            lambda: output.table(
                "unreadable_summaries.json", unreadable_summaries(summaries_df), "json"
            ),
        )[0]


def list_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the experiments in the artefact store with their model versions, in descending version name order."""
    return get_model_versions(load(spark, data_dir, "store_objects"))


def latest_model_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest model file for each experiment in the artefact store."""
    return get_latest_model_files(load(spark, data_dir, "store_objects"))
