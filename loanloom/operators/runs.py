"""Experiment tracking reports: latest metrics, rankings, best runs and nested exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql import literal, quoted
from loanloom.operators.columns import aggregate, with_expressions
from loanloom.operators.skew import join_lookup, add_row_numbers

RANKING_METRICS = ("pr_auc", "roc_auc", "f1_score")
RUNS_PER_PAGE = 200


def latest_metrics(log: DataFrame) -> DataFrame:
    """Return the latest entry per run and metric, ordered by step, timestamp and value. Nulls and NaNs are ignored.

    The result has the same columns as the log, so it can be merged incrementally with further entries.
    """
    valid_df = log.filter("metric_value IS NOT NULL AND NOT isnan(metric_value)")
    latest_df = aggregate(
        valid_df,
        ["run_id", "metric_name"],
        entry="max(struct(step_no, logged_at, metric_value))",
    )
    return latest_df.selectExpr(
        "run_id",
        "metric_name",
        "entry.metric_value",
        "entry.step_no",
        "entry.logged_at",
    )


def filter_active_runs(runs_df: DataFrame) -> DataFrame:
    """Return the runs that have not been deleted, regardless of run status."""
    return runs_df.filter("lifecycle_stage = 'active'")


def with_metric_columns(
    runs_df: DataFrame, log: DataFrame, metrics_by_column: dict[str, str]
) -> DataFrame:
    """Add the latest metric values as columns, given a mapping from column name to metric name."""
    metrics_df = log.filter(
        f"metric_name IN ({', '.join(map(literal, metrics_by_column.values()))}) AND NOT isnan(metric_value)"
    )
    entry_expr = "struct(step_no, logged_at, metric_value)"
    latest_exprs = {
        column: f"max(if(metric_name = {literal(metric)}, {entry_expr}, NULL)).metric_value"
        for column, metric in metrics_by_column.items()
    }
    return runs_df.join(
        aggregate(
            metrics_df.filter("metric_value IS NOT NULL"), ["run_id"], **latest_exprs
        ),
        "run_id",
        "left",
    )


def rank_runs(
    runs_df: DataFrame, log: DataFrame, metrics: Sequence[str] = RANKING_METRICS
) -> DataFrame:
    """Rank each experiment's runs by the first of `metrics`, descending, breaking ties by most recent start."""
    model_name_expr = "try_element_at(filter(params, entry -> entry.entry_name = 'model_name'), -1).entry_text"
    run_info_df = runs_df.selectExpr(
        "experiment_name",
        "run_id",
        "run_name",
        "started_at",
        f"{model_name_expr} AS model_name",
    )
    scored_df = with_metric_columns(run_info_df, log, dict(zip(metrics, metrics)))
    order_by = [F.desc_nulls_last(quoted(metrics[0])), F.desc("started_at"), "run_id"]
    return add_row_numbers(
        scored_df, ["experiment_name"], order_by, "rank_no"
    ).selectExpr(
        "experiment_name",
        "int(rank_no) AS rank_no",
        "run_id",
        "run_name",
        "model_name",
        *map(quoted, metrics),
    )


def select_best_runs(runs_df: DataFrame, log: DataFrame, metric: str) -> DataFrame:
    """Select the run with the highest `metric` in each experiment, breaking ties by most recent start."""
    scored_df = with_metric_columns(runs_df, log, {"value": metric})
    age_expr = "timestamp_ntz'1970-01-01 00:00:00' - started_at"
    best_run_expr = (
        f"min(struct(value IS NULL, -value, {age_expr}, run_id, run_name, value))"
    )
    return aggregate(
        scored_df,
        ["experiment_name"],
        run_count="count(*)",
        scored_runs="count(value)",
        best=best_run_expr,
    ).selectExpr(
        "experiment_name",
        "run_count",
        "scored_runs",
        "best.run_id",
        "coalesce(best.run_name, '') AS run_name",
        "coalesce(best.value, 0D) AS best_value",
    )


def build_nested_runs(runs_df: DataFrame, log: DataFrame) -> DataFrame:
    """Return each run with its latest metrics, parameters and tags as arrays sorted by name.

    Parameters and tags are deduplicated by name, keeping the last entry. Those with a null name are dropped.
    """
    array_cols = ("params", "run_tags")
    add_position_lambda = "(entry, i) -> named_struct('name', entry.entry_name, 'position', i, 'text', entry.entry_text)"
    sort_exprs = {
        name: f"sort_array(transform(coalesce({name}, array()), {add_position_lambda}))"
        for name in array_cols
    }
    dedup_exprs = {
        name: f"transform(filter({name}, (e, i) -> e.name IS NOT NULL AND NOT e.name <=> get({name}, i + 1).name),"
        " e -> named_struct('entry_name', e.name, 'entry_text', e.text))"
        for name in array_cols
    }
    metrics_df = aggregate(
        latest_metrics(log),
        ["run_id"],
        metrics="sort_array(collect_list(struct(metric_name, metric_value)))",
    )
    deduplicated_df = with_expressions(
        with_expressions(runs_df, sort_exprs), dedup_exprs
    )
    return deduplicated_df.join(metrics_df, "run_id", "left").selectExpr(
        "run_id",
        "experiment_name",
        "coalesce(run_name, '') AS run_name",
        "run_status",
        "started_at",
        "ended_at",
        "coalesce(metrics, array()) AS metrics",
        *array_cols,
    )


def paginate_experiments(
    nested_runs_df: DataFrame,
    best_runs_df: DataFrame,
    runs_per_page: int = RUNS_PER_PAGE,
) -> DataFrame:
    """Group the output of `build_nested_runs` by experiment and attach the best run from `select_best_runs`.

    Large experiments are split into pages of about `runs_per_page` runs, one record each, to limit record size.
    """
    headers_df = best_runs_df.selectExpr(
        "experiment_name",
        "run_count",
        f"ceil(run_count / {runs_per_page}) AS page_count",
        "struct(run_id, run_name, best_value) AS best_run",
    )
    run_expr = f"struct({', '.join(name for name in nested_runs_df.columns if name != 'experiment_name')})"
    paged_df = join_lookup(
        nested_runs_df, headers_df, ["experiment_name"], ["run_id"]
    ).selectExpr("*", "1 + pmod(hash(run_id), page_count) AS page_no")
    return aggregate(
        paged_df,
        [*headers_df.columns, "page_no"],
        runs=f"sort_array(collect_list({run_expr}))",
    )
