"""Detect statistical drift between reference and current data, and alert on model metric changes.

The tests take `value_counts` output, so each dataset is scanned once for all features and groups.
The counts are read more than once and should be persisted or cached. If the reference also has the
grouping columns (e.g. branch), each group is compared with its own reference. Otherwise (e.g. week),
all groups are compared with the same reference, which is never replicated per group.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanloom.fields import CATEGORICAL_FEATURES, CONTINUOUS_FEATURES, FEATURES
from loanloom.functions.arithmetic import percent_of
from loanloom.functions.distributions import chi_square_tail, kolmogorov_tail
from loanloom.functions.sql import literal
from loanloom.operators.columns import aggregate, get_existing_columns, with_expressions
from loanloom.operators.skew import add_running_totals

MIN_P_VALUE = 1e-9


@dataclass(frozen=True)
class DriftThresholds:
    """Thresholds for drift detection and metric alerts."""

    ks_statistic: float = 0.3
    p_value: float = 0.05
    # Fractions of drifted features above which a table is flagged as drifted or severely drifted.
    drifted_share: float = 0.2
    severe_share: float = 0.5
    # Relative change in a monitored metric above which an alert is raised; high severity above twice this.
    metric_change_pct: float = 5.0
    watched_metrics: tuple[str, ...] = ("accuracy", "weighted_f1", "roc_auc")


DEFAULT_THRESHOLDS = DriftThresholds()


def _filter_features(counts: DataFrame, features: Sequence[str]) -> DataFrame:
    return counts.filter(
        f"feature_name IN ({', '.join(map(literal, features)) or 'NULL'})"
    )


def _align_counts(
    reference: DataFrame, current: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the reference count (`ref`) and current count (`cur`) for each key and value."""
    combined_df = reference.selectExpr(
        *keys, "value", "row_count AS ref", "0L AS cur"
    ).unionByName(current.selectExpr(*keys, "value", "0L AS ref", "row_count AS cur"))
    return aggregate(combined_df, [*keys, "value"], ref="sum(ref)", cur="sum(cur)")


def _with_p_value(
    test_results: DataFrame, p_value_expr: str, drift_condition: str
) -> DataFrame:
    p_values_df = test_results.selectExpr("*", f"{p_value_expr} AS p_value")
    reported_p_value_expr = f"if(p_value < {MIN_P_VALUE}, 0D, p_value)"
    return with_expressions(
        p_values_df,
        {"p_value": reported_p_value_expr, "drift_detected": drift_condition},
    )


def compute_ks_distances(
    reference: DataFrame, current: DataFrame, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance (maximum CDF difference) per group and feature."""
    reference, current = (df.filter("value IS NOT NULL") for df in (reference, current))
    keys = [*groups, "feature_name"]
    shared_keys = get_existing_columns(reference, keys)
    cumulative_df = add_running_totals(
        _align_counts(reference, current, shared_keys),
        shared_keys,
        ["value"],
        ["ref", "cur"],
    )
    if shared_keys != keys:
        # A group's maximum CDF difference occurs at or just below one of its own values, so the
        # reference's cumulative counts are only needed at those values.
        lookup_df = cumulative_df.filter("cur > 0").select(
            *shared_keys, "value", "ref", "ref_so_far", "ref_total"
        )
        current_cumulative_df = add_running_totals(
            current.withColumnRenamed("row_count", "cur"), keys, ["value"], ["cur"]
        )
        cumulative_df = current_cumulative_df.join(lookup_df, [*shared_keys, "value"])
    cdf_diff_at_value = "abs(ref_so_far / ref_total - cur_so_far / cur_total)"
    cdf_diff_below_value = (
        "abs((ref_so_far - ref) / ref_total - (cur_so_far - cur) / cur_total)"
    )
    return aggregate(
        cumulative_df.filter("ref_total > 0 AND cur_total > 0"),
        keys,
        reference_count="max(ref_total)",
        current_count="max(cur_total)",
        ks_statistic=f"max(greatest({cdf_diff_at_value}, {cdf_diff_below_value}))",
    )


def ks_tests(
    reference: DataFrame,
    current: DataFrame,
    groups: Sequence[str] = (),
    thresholds: DriftThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run two-sample Kolmogorov-Smirnov tests with asymptotic p-values."""
    scaled_df = compute_ks_distances(reference, current, groups).selectExpr(
        "*",
        "ks_statistic * sqrt(double(reference_count) * current_count / (reference_count + current_count)) AS t",
    )
    drift_condition = (
        f"ks_statistic > {thresholds.ks_statistic}D AND p_value < {thresholds.p_value}D"
    )
    return _with_p_value(scaled_df, kolmogorov_tail("t"), drift_condition).drop("t")


def chi_square_tests(
    reference: DataFrame,
    current: DataFrame,
    groups: Sequence[str] = (),
    thresholds: DriftThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run chi-square tests of homogeneity over the union of reference and current categories.

    Features with two categories use Yates' correction, and those with one are omitted. Each window
    covers the categories of a single feature, at most a dozen after validation.
    """
    reference, current = (df.filter("value IS NOT NULL") for df in (reference, current))
    keys = [*groups, "feature_name"]
    shared_keys = get_existing_columns(reference, keys)
    group_window = f"OVER (PARTITION BY {', '.join(keys)})"
    expected_df = reference.selectExpr(*shared_keys, "value", "row_count AS ref")
    reference_totals_df = aggregate(
        reference, shared_keys, n="sum(row_count)", known_categories="count(*)"
    )
    observed_df = current.withColumnRenamed("row_count", "cur").join(
        expected_df, [*shared_keys, "value"], "left"
    )
    contingency_df = observed_df.join(reference_totals_df, shared_keys).selectExpr(
        *keys,
        "double(coalesce(ref, 0)) AS ref",
        "double(cur) AS cur",
        "n",
        f"sum(cur) {group_window} AS m",
        f"int(known_categories + count_if(ref IS NULL) {group_window} - 1) AS degrees_of_freedom",
    )

    def build_chi2_term(ref: str, cur: str) -> str:
        deviation_expr = f"greatest(abs({ref} * m - {cur} * n) - if(degrees_of_freedom = 1, (n + m) / 2, 0D), 0D)"
        return f"coalesce(try_divide(pow({deviation_expr}, 2), ({ref} + {cur}) * n * m), 0D)"

    # Categories missing from a group can be pooled into one term without changing the statistic.
    test_results = aggregate(
        contingency_df.filter("degrees_of_freedom > 0"),
        [*keys, "n", "m", "degrees_of_freedom"],
        chi2_statistic=f"sum({build_chi2_term('ref', 'cur')}) + {build_chi2_term('(n - sum(ref))', '0D')}",
    ).withColumnsRenamed({"n": "reference_count", "m": "current_count"})
    p_value_expr = chi_square_tail("chi2_statistic", "degrees_of_freedom")
    return _with_p_value(test_results, p_value_expr, f"p_value < {thresholds.p_value}D")


def feature_tests(
    reference: DataFrame,
    current: DataFrame,
    groups: Sequence[str] = (),
    thresholds: DriftThresholds = DEFAULT_THRESHOLDS,
    continuous_features: Sequence[str] = CONTINUOUS_FEATURES,
    categorical_features: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Test each feature for drift, using 'ks' for continuous and 'chi_square' for categorical features."""
    results = [
        test_fn(
            _filter_features(reference, features),
            _filter_features(current, features),
            groups,
            thresholds,
        ).selectExpr(
            *groups,
            "feature_name",
            f"'{test_name}' AS test_name",
            "current_count",
            f"{statistic_col} AS test_statistic",
            "p_value",
            "drift_detected",
        )
        for test_name, test_fn, statistic_col, features in (
            ("ks", ks_tests, "ks_statistic", continuous_features),
            ("chi_square", chi_square_tests, "chi2_statistic", categorical_features),
        )
    ]
    return results[0].unionByName(results[1])


def add_drift_verdicts(
    groups_df: DataFrame,
    test_results: DataFrame,
    groups: Sequence[str],
    thresholds: DriftThresholds = DEFAULT_THRESHOLDS,
    feature_count: int | None = len(FEATURES),
) -> DataFrame:
    """Add drift status and severity from `feature_tests` results to `groups_df` (one row per group).

    The drift ratio's denominator is `feature_count`, or the number of tested features if that is None.
    """
    summary_df = aggregate(
        test_results,
        groups,
        tested="int(count(*))",
        drifted="sort_array(collect_list(if(drift_detected, feature_name, NULL)))",
    )
    drift_stats_df = groups_df.join(summary_df, list(groups), "left").selectExpr(
        *groups_df.columns,
        "coalesce(tested, 0) AS tested_features",
        "coalesce(array_size(drifted), 0) AS drifted_features",
        "concat_ws(',', drifted) AS drifted_names",
        f"coalesce(array_size(drifted) / {feature_count or 'tested'}, 0D) AS drift_ratio",
    )
    drift_condition = f"drift_ratio > {thresholds.drifted_share}D"
    return drift_stats_df.selectExpr(
        "*",
        f"{drift_condition} AS drift_detected",
        f"CASE WHEN drift_ratio > {thresholds.severe_share}D THEN 'high' WHEN {drift_condition} THEN 'medium'"
        " WHEN drift_ratio > 0 THEN 'low' ELSE 'none' END AS severity",
    )


def compare_metrics(
    reference: DataFrame,
    current: DataFrame,
    thresholds: DriftThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compare `metric_value` across two tables, joining on `metric_name` and the other reference columns.

    Large improvements also raise alerts, since they are just as indicative of a data change.
    `direction` distinguishes improvements from regressions.
    """
    join_keys = [name for name in reference.columns if name != "metric_value"]
    joined_df = current.withColumnRenamed("metric_value", "current_value").join(
        reference.withColumnRenamed("metric_value", "reference_value"), join_keys
    )
    changes_df = joined_df.selectExpr(
        *(name for name in current.columns if name != "metric_value"),
        "reference_value",
        "current_value",
        "current_value - reference_value AS difference",
        f"{percent_of('current_value - reference_value', 'reference_value')} AS change_pct",
    )
    watched_metrics_sql = ", ".join(map(literal, thresholds.watched_metrics))
    threshold_pct = thresholds.metric_change_pct
    return changes_df.selectExpr(
        "*",
        f"CASE WHEN metric_name NOT IN ({watched_metrics_sql}) THEN 'none' WHEN abs(change_pct) > {2 * threshold_pct}D THEN 'high'"
        f" WHEN abs(change_pct) > {threshold_pct}D THEN 'medium' ELSE 'none' END AS severity",
        "CASE WHEN difference > 0 THEN 'better' WHEN difference < 0 THEN 'worse' ELSE 'same' END AS direction",
    )
