"""Binary classification metrics, computed for any number of models in a single query plan.

The input has `target_bad`, `prediction` and `prob_class_1` columns, and `groups` lists the grouping
columns, such as model, fold or week. Tied scores are aggregated map-side before sorting, and the
sort itself is partitioned, so one large test set is distributed as evenly as many small ones.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.fields import LABEL_COL
from loanloom.functions.arithmetic import ratio_or_zero
from loanloom.operators.columns import aggregate, with_expressions
from loanloom.operators.ranking import ranking_totals
from loanloom.operators.skew import join_lookup, add_running_totals
from loanloom.runtime import collect_bounded, is_small, materialize

METRICS = (
    "accuracy",
    "weighted_precision",
    "weighted_recall",
    "weighted_f1",
    "roc_auc",
    "average_precision",
)
FOLD_METRICS = ("accuracy", "weighted_f1", "roc_auc", "average_precision")
TUNED_SUFFIX = "_optimized"

_SCORE = "if(prob_class_1 >= 0 AND prob_class_1 <= 1, prob_class_1, NULL)"
_CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
_CONFUSION_COUNT_EXPRS = {
    cell: f"count_if({LABEL_COL} = {y} AND prediction = {p})"
    for cell, (y, p) in _CONFUSION_CELLS.items()
}
_CASE_COUNT = "(tn + fp + fn + tp)"

# Ranking metrics as aggregates over per-score counts and their running totals in descending score order.
_HAS_BOTH_LABELS = "sum(bad) > 0 AND sum(good) > 0"
_ROC_AUC = f"if({_HAS_BOTH_LABELS}, sum(good * (bad_so_far - bad / 2)) / sum(bad) / sum(good), NULL)"
_AVERAGE_PRECISION = f"if({_HAS_BOTH_LABELS}, sum(bad * try_divide(bad_so_far, bad_so_far + good_so_far)) / sum(bad), NULL)"


def _build_class_metric_exprs(tp: str, fp: str, fn: str) -> dict[str, str]:
    return {
        "precision": ratio_or_zero(tp, f"{tp} + {fp}"),
        "recall": ratio_or_zero(tp, f"{tp} + {fn}"),
        "f1": ratio_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


_GOOD_CLASS_METRICS = _build_class_metric_exprs("tn", "fn", "fp")
_BAD_CLASS_METRICS = _build_class_metric_exprs("tp", "fp", "fn")
_WEIGHTED_METRICS = {
    name: f"((tn + fp) * {_GOOD_CLASS_METRICS[name]} + (tp + fn) * {_BAD_CLASS_METRICS[name]}) / {_CASE_COUNT}"
    for name in _BAD_CLASS_METRICS
}


def with_prediction(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add a `prediction` column that is 1 where the probability of a bad loan exceeds the threshold."""
    return with_expressions(
        scored, {"prediction": f"int(prob_class_1 > {float(threshold)}D)"}
    )


def _filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.filter(f"{LABEL_COL} IN (0, 1) AND prediction IN (0, 1)")


def _filter_valid_probabilities(predictions: DataFrame) -> DataFrame:
    return _filter_valid_predictions(predictions).filter(
        "prob_class_1 >= 0 AND prob_class_1 <= 1"
    )


def confusion_matrix(predictions: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return four rows per group, with the case count for each combination of true and predicted label."""
    stack_args = ", ".join(
        f"{y}, {p}, {cell}" for cell, (y, p) in _CONFUSION_CELLS.items()
    )
    counts = aggregate(
        _filter_valid_predictions(predictions), groups, **_CONFUSION_COUNT_EXPRS
    )
    return counts.selectExpr(
        *groups, f"stack(4, {stack_args}) AS ({LABEL_COL}, prediction, case_count)"
    )


def classification_report(predictions: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return precision, recall, F1 and support for each observed class, plus macro and weighted averages."""
    class_count = "(signum(tn + fp + fn) + signum(tp + fp + fn))"
    macro_metrics = {
        name: f"({_GOOD_CLASS_METRICS[name]} + {_BAD_CLASS_METRICS[name]}) / {class_count}"
        for name in _BAD_CLASS_METRICS
    }
    report_rows = (
        ("'0'", *_GOOD_CLASS_METRICS.values(), "tn + fp", "tn + fp + fn > 0"),
        ("'1'", *_BAD_CLASS_METRICS.values(), "tp + fn", "tp + fp + fn > 0"),
        ("'macro avg'", *macro_metrics.values(), _CASE_COUNT, "true"),
        ("'weighted avg'", *_WEIGHTED_METRICS.values(), _CASE_COUNT, "true"),
    )
    stack_expr = f"stack(4, {', '.join(expr for row in report_rows for expr in row)})"
    counts = aggregate(
        _filter_valid_predictions(predictions), groups, **_CONFUSION_COUNT_EXPRS
    ).filter(f"{_CASE_COUNT} > 0")
    report = counts.selectExpr(
        *groups,
        f"{stack_expr} AS (line_name, precision_score, recall_score, f1_score, support, occurs)",
    )
    return report.filter("occurs").drop("occurs")


def _compute_sorted_ranking_totals(
    scored: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Compute the same result as `ranking_totals` with a sort that scales to any number of groups."""
    score_counts = aggregate(
        scored, [*groups, "score"], **_CONFUSION_COUNT_EXPRS
    ).selectExpr(
        "*",
        "if(score IS NULL, 0, tp + fn) AS bad",
        "if(score IS NULL, 0, tn + fp) AS good",
    )
    return aggregate(
        add_running_totals(score_counts, groups, [F.desc("score")], ["bad", "good"]),
        groups,
        **{cell: f"sum({cell})" for cell in _CONFUSION_CELLS},
        roc_auc=_ROC_AUC,
        average_precision=_AVERAGE_PRECISION,
    )


def compute_classification_metrics(
    predictions: DataFrame, groups: Sequence[str], few_groups: bool = False
) -> DataFrame:
    """Compute `case_count`, all `METRICS` and `bad_f1` (the F1 score of the bad class) for each group.

    The ranking metrics are exact. They use only rows with a probability in [0, 1] and are null unless
    those rows contain both labels. Set `few_groups` to speed up ranking on a large table with few groups.
    """
    scored = _filter_valid_predictions(predictions).selectExpr(
        "*", f"{_SCORE} AS score"
    )
    totals = (
        ranking_totals
        if groups and few_groups and not is_small(scored)
        else _compute_sorted_ranking_totals
    )(scored, groups)
    return totals.selectExpr(
        *groups,
        f"{_CASE_COUNT} AS case_count",
        f"(tp + tn) / {_CASE_COUNT} AS accuracy",
        *(f"{expr} AS weighted_{name}" for name, expr in _WEIGHTED_METRICS.items()),
        f"{_BAD_CLASS_METRICS['f1']} AS bad_f1",
        "roc_auc",
        "average_precision",
    )


def collect_metrics_by_group(
    scores: DataFrame, group_col: str
) -> dict[str, dict[str, float | None]]:
    """Evaluate probabilities and collect the metrics by a low-cardinality column, such as the train/test split."""
    metrics = compute_classification_metrics(
        with_prediction(scores), [group_col], few_groups=True
    )
    rows = collect_bounded(metrics, 10_000, f"values of {group_col}")
    return {
        row[group_col]: {
            name: value for name, value in row.asDict().items() if name != group_col
        }
        for row in rows
    }


def compute_curve_points(predictions: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute cumulative counts at each distinct `threshold` for the ROC and precision-recall curves."""
    valid_predictions = _filter_valid_probabilities(predictions).withColumnRenamed(
        "prob_class_1", "threshold"
    )
    score_counts = aggregate(
        valid_predictions,
        [*groups, "threshold"],
        bad=f"count_if({LABEL_COL} = 1)",
        good=f"count_if({LABEL_COL} = 0)",
        point="1L",
    )
    return add_running_totals(
        score_counts, groups, [F.desc("threshold")], ["bad", "good", "point"]
    )


def roc_curve(points: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Build the ROC curve from `compute_curve_points` output for each group that contains both labels."""
    return points.filter("bad_total > 0 AND good_total > 0").selectExpr(
        *groups,
        "point_so_far AS point_no",
        "threshold",
        "good_so_far / good_total AS false_positive_rate",
        "bad_so_far / bad_total AS true_positive_rate",
    )


def precision_recall_curve(points: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Build the precision-recall curve from `compute_curve_points` output for each group with a bad case."""
    return points.filter("bad_total > 0").selectExpr(
        *groups,
        "point_so_far AS point_no",
        "threshold",
        "bad_so_far + good_so_far AS flagged_count",
        "bad_so_far / (bad_so_far + good_so_far) AS precision_score",
        "bad_so_far / bad_total AS recall_score",
    )


def estimate_ranking_metrics(
    predictions: DataFrame,
    groups: Sequence[str],
    auc_tolerance: float = 0.005,
    precision_tolerance: float = 0.01,
    bin_count: int = 4096,
) -> DataFrame:
    """Estimate ROC AUC and average precision with guaranteed error bounds, usually without sorting the scores.

    A single pass counts each group's labels in `bin_count` score bins. Only the order within a bin is
    unknown, which bounds the error. Groups whose scores are too tightly clustered to meet the
    requested tolerances fall back to exact computation.
    """
    valid_predictions = _filter_valid_probabilities(predictions)
    bins = aggregate(
        valid_predictions.selectExpr("*", f"int(prob_class_1 * {bin_count}) AS bin_no"),
        [*groups, "bin_no"],
        bad=f"count_if({LABEL_COL} = 1)",
        good=f"count_if({LABEL_COL} = 0)",
        is_mixed="min(prob_class_1) < max(prob_class_1)",
    )
    window_clause = f"OVER (PARTITION BY {', '.join(groups)} ORDER BY bin_no DESC ROWS UNBOUNDED PRECEDING)"
    cumulative_counts = bins.selectExpr(
        "*",
        f"sum(bad) {window_clause} AS bad_so_far",
        f"sum(good) {window_clause} AS good_so_far",
    )
    precision_upper_bound = "bad_so_far / (bad_so_far + good_so_far - good)"
    precision_lower_bound = (
        "(bad_so_far - bad + 1) / (bad_so_far - bad + 1 + good_so_far)"
    )
    estimates = aggregate(
        cumulative_counts,
        groups,
        case_count="sum(bad + good)",
        bad_count="sum(bad)",
        roc_auc=_ROC_AUC,
        average_precision=_AVERAGE_PRECISION,
        is_close=(
            f"sum(if(is_mixed, bad / 2 * good, 0)) <= {auc_tolerance}D * sum(bad) * sum(good) AND"
            f" sum(if(is_mixed AND bad > 0, bad * ({precision_upper_bound} - {precision_lower_bound}), 0))"
            f" <= {precision_tolerance}D * sum(bad)"
        ),
    )
    estimates = materialize(estimates.filter("roc_auc IS NOT NULL"))
    accepted_estimates = estimates.filter("is_close").drop("is_close")
    fallback_groups = estimates.filter("NOT is_close").select(
        *groups, "case_count", "bad_count"
    )
    if fallback_groups.isEmpty():
        return accepted_estimates
    fallback_predictions = join_lookup(
        valid_predictions,
        fallback_groups.select(*groups),
        groups,
        spread_by=valid_predictions.columns,
    )
    exact_metrics = compute_classification_metrics(fallback_predictions, groups).select(
        *groups, "roc_auc", "average_precision"
    )
    return accepted_estimates.unionByName(
        fallback_groups.join(exact_metrics, list(groups))
    )


def unpivot_metrics(
    metrics: DataFrame, groups: Sequence[str], metric_names: Sequence[str] = METRICS
) -> DataFrame:
    """Unpivot to one row per group and `metric_name`, dropping rows with a null `metric_value`."""
    return metrics.unpivot(
        list(groups), list(metric_names), "metric_name", "metric_value"
    ).filter("metric_value IS NOT NULL")


def summarise_folds(
    predictions: DataFrame, groups: Sequence[str], few_groups: bool = False
) -> DataFrame:
    """Compute each group's mean and population standard deviation of `FOLD_METRICS` across `fold_no` values."""
    fold_metrics = compute_classification_metrics(
        predictions, [*groups, "fold_no"], few_groups
    )
    return aggregate(
        unpivot_metrics(fold_metrics, groups, FOLD_METRICS),
        [*groups, "metric_name"],
        fold_count="int(count(*))",
        mean_score="avg(metric_value)",
        std_score="if(stddev_pop(metric_value) < 1e-9, 0D, stddev_pop(metric_value))",
    )


def select_best_models(
    metrics: DataFrame, groups: Sequence[str], include_tuned: bool = False
) -> DataFrame:
    """Select each group's best `model_name` by average precision and, separately, by ROC AUC.

    Tuned models are ranked by average precision only if `include_tuned` is set. Null and zero values
    are ignored, and ties at nine decimal places are broken by model name in ascending order.
    """

    def build_best_model_expr(metric: str, condition: str) -> str:
        candidate_struct = f"named_struct('order', -round({metric}, 9), 'name', model_name, 'value', {metric})"
        return f"min(if({metric} > 0 AND {condition}, {candidate_struct}, NULL))"

    is_eligible = (
        "true" if include_tuned else f"NOT endswith(model_name, '{TUNED_SUFFIX}')"
    )
    best_by_precision = build_best_model_expr("average_precision", is_eligible)
    best_by_auc = build_best_model_expr("roc_auc", "true")
    return aggregate(
        metrics,
        groups,
        model_count="int(count(*))",
        best_model=f"{best_by_precision}.name",
        best_average_precision=f"{best_by_precision}.value",
        auc_leader=f"{best_by_auc}.name",
        best_roc_auc=f"{best_by_auc}.value",
    )


def summarise_predictions(
    predictions: DataFrame, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute prediction counts, the positive rate and probability statistics. Labels are not required."""
    return aggregate(
        predictions.filter("prediction IN (0, 1)"),
        groups,
        total_predictions="count(*)",
        positive_predictions="count_if(prediction = 1)",
        negative_predictions="count_if(prediction = 0)",
        positive_rate="avg(prediction)",
        avg_probability=f"avg({_SCORE})",
        min_probability=f"min({_SCORE})",
        max_probability=f"max({_SCORE})",
    )
