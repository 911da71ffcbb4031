"""Monitoring for data drift in new applications and performance degradation in stored models."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanloom.fields import ID_COL, LABEL_COL, STANDARD_FIELDS, Fields
from loanloom.functions.arithmetic import sigmoid, week_start
from loanloom.functions.sql import literal
from loanloom.models.stored import LinearTerms
from loanloom.operators.columns import aggregate, get_existing_columns
from loanloom.operators.drift import (
    DEFAULT_THRESHOLDS,
    DriftThresholds,
    chi_square_tests,
    add_drift_verdicts,
    feature_tests,
    ks_tests,
    compare_metrics,
)
from loanloom.operators.drift_profile import ReferenceProfile
from loanloom.operators.metrics import compute_classification_metrics, unpivot_metrics
from loanloom.operators.outcomes import label_applications
from loanloom.operators.profiling import histograms
from loanloom.operators.quality import count_valid_values
from loanloom.operators.steps import load_step
from loanloom.plans.inputs import (
    load_clean_feed,
    history,
    load_labelled_history,
    raw_feed,
    raw_history,
)
from loanloom.runtime import run_concurrently, materialize
from loanloom.sources.formats import overwrite_partitions
from loanloom.sources.output import Output
from loanloom.sources.tables import load


def _materialize_value_counts(
    reference_df: DataFrame,
    current_df: DataFrame,
    fields: Fields,
    group_cols: Sequence[str] = (),
) -> list[DataFrame]:
    """Materialize counts of valid values in each raw DataFrame, grouped by any of `group_cols` it contains."""
    count_dfs = (
        count_valid_values(df, get_existing_columns(df, group_cols), fields.rules)
        for df in (reference_df, current_df)
    )
    return run_concurrently(
        reference_df.sparkSession, *(partial(materialize, df) for df in count_dfs)
    )


def _count_rows_by_group(
    counts_df: DataFrame, group_col: str, output_col: str
) -> DataFrame:
    """Derive each group's row count from its value counts, which sum to that total for every feature."""
    feature_totals_df = aggregate(
        counts_df, [group_col, "feature_name"], size="sum(row_count)"
    )
    return aggregate(feature_totals_df, [group_col], **{output_col: "max(size)"})


def _load_reference_and_current_counts(
    spark: SparkSession, data_dir: str, columns: Sequence[str], fields: Fields
) -> list[DataFrame]:
    return _materialize_value_counts(
        raw_history(spark, data_dir, columns),
        raw_feed(spark, data_dir, columns),
        fields,
    )


def drift_ks_tests(
    spark: SparkSession,
    data_dir: str,
    thresholds: DriftThresholds = DEFAULT_THRESHOLDS,
    fields: Fields = STANDARD_FIELDS,
) -> DataFrame:
    """Run a Kolmogorov-Smirnov drift test per continuous feature, comparing historical and new applications."""
    return ks_tests(
        *_load_reference_and_current_counts(spark, data_dir, fields.continuous, fields),
        thresholds=thresholds,
    )


def drift_chi_square_tests(
    spark: SparkSession,
    data_dir: str,
    thresholds: DriftThresholds = DEFAULT_THRESHOLDS,
    fields: Fields = STANDARD_FIELDS,
) -> DataFrame:
    """Run a chi-square drift test per categorical feature, comparing historical and new applications."""
    return chi_square_tests(
        *_load_reference_and_current_counts(spark, data_dir, fields.codes, fields),
        thresholds=thresholds,
    )


def weekly_drift_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_week: str | None = None,
    last_week: str | None = None,
    thresholds: DriftThresholds = DEFAULT_THRESHOLDS,
    fields: Fields = STANDARD_FIELDS,
) -> DataFrame:
    """Check each week of new applications for drift against the full history.

    `first_week` and `last_week` accept any ISO date within those weeks. Results are partitioned by
    week, and a rerun overwrites only the partitions it covers.
    """
    output = Output.of_job(spark, output_dir, "weekly_drift")
    feed_df = raw_feed(spark, data_dir, ["submitted_at", *fields.features]).filter(
        "submitted_at IS NOT NULL"
    )
    if first_week:
        feed_df = feed_df.filter(
            f"submitted_at >= {week_start(literal(str(first_week)))}"
        )
    if last_week:
        feed_df = feed_df.filter(
            f"submitted_at < {week_start(literal(str(last_week)))} + 7"
        )
    weekly_df = feed_df.selectExpr("*", f"{week_start('submitted_at')} AS week_start")
    reference_df, current_df = _materialize_value_counts(
        raw_history(spark, data_dir, fields.features), weekly_df, fields, ["week_start"]
    )
    tests_df = materialize(
        feature_tests(
            reference_df,
            current_df,
            ["week_start"],
            thresholds,
            fields.continuous,
            fields.codes,
        )
    )
    row_counts_df = _count_rows_by_group(current_df, "week_start", "row_count")
    verdicts_df = add_drift_verdicts(
        row_counts_df, tests_df, ["week_start"], thresholds, len(fields.features)
    )
    run_concurrently(
        spark,
        lambda: overwrite_partitions(
            tests_df, output.path("feature_tests.parquet"), "week_start"
        ),
        lambda: overwrite_partitions(
            verdicts_df, output.path("verdicts.parquet"), "week_start"
        ),
    )
    return verdicts_df


def drift_by_branch(
    spark: SparkSession,
    data_dir: str,
    thresholds: DriftThresholds = DEFAULT_THRESHOLDS,
    fields: Fields = STANDARD_FIELDS,
) -> DataFrame:
    """Detect drift by comparing each branch's new applications with that branch's own history."""
    input_dfs = (
        loader(spark, data_dir, ["branch_id", *fields.features])
        for loader in (raw_history, raw_feed)
    )
    reference_df, current_df = _materialize_value_counts(
        *(df.filter("branch_id IS NOT NULL") for df in input_dfs), fields, ["branch_id"]
    )
    row_counts_df = _count_rows_by_group(
        reference_df, "branch_id", "reference_rows"
    ).join(_count_rows_by_group(current_df, "branch_id", "current_rows"), "branch_id")
    tests_df = feature_tests(
        reference_df,
        current_df,
        ["branch_id"],
        thresholds,
        fields.continuous,
        fields.codes,
    )
    return add_drift_verdicts(
        row_counts_df, tests_df, ["branch_id"], thresholds, len(fields.features)
    )


def drift_densities(
    spark: SparkSession,
    data_dir: str,
    bin_count: int = 30,
    fields: Fields = STANDARD_FIELDS,
) -> DataFrame:
    """Compute density histograms of the continuous features for the reference and current data."""
    reference_df, current_df = _load_reference_and_current_counts(
        spark, data_dir, fields.continuous, fields
    )
    counts_df = reference_df.selectExpr("*", "'reference' AS side_name").union(
        current_df.selectExpr("*", "'current'")
    )
    return histograms(counts_df, ["side_name"], bin_count).drop("bin_high")


def approx_daily_ks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    profile_path: str | None = None,
    fields: Fields = STANDARD_FIELDS,
) -> DataFrame:
    """Estimate daily KS statistics (within 0.01) for continuous features from a compact reference profile.

    Passing the `profile_path` of an earlier run avoids reading the historical data.
    """
    if profile_path is None:
        profile_path = Output.of_job(spark, output_dir, "daily_ks").path(
            "reference_profile.json"
        )
        history_df = history(spark, data_dir, fields.continuous, fields)
        ReferenceProfile.fit(history_df, fields.continuous).save(spark, profile_path)
    feed_df = load_clean_feed(
        spark, data_dir, ["submitted_at", *fields.continuous], fields
    )
    daily_df = feed_df.selectExpr("*", "date(submitted_at) AS event_date")
    return load_step(spark, profile_path).ks_estimates(
        daily_df.filter("event_date IS NOT NULL"), ["event_date"]
    )


def performance_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_names: Sequence[str] = ("best_model", "previous_model"),
    thresholds: DriftThresholds = DEFAULT_THRESHOLDS,
    fields: Fields = STANDARD_FIELDS,
) -> DataFrame:
    """Compare each stored model's weekly metrics with its historical baseline and write the alerts."""
    terms_df = load(spark, data_dir, "model_terms")
    models = [LinearTerms.load(terms_df, name) for name in model_names]

    def compute_log_odds(df: DataFrame, *passthrough_exprs: str) -> DataFrame:
        log_odds_exprs = (
            f"{model.log_odds(get_existing_columns(df, fields.features))} AS z{i}"
            for i, model in enumerate(models)
        )
        return df.selectExpr(*passthrough_exprs, *log_odds_exprs)

    scored_history_df = compute_log_odds(
        load_labelled_history(spark, data_dir, fields=fields), LABEL_COL
    )
    feed_df = load_clean_feed(
        spark, data_dir, ["submitted_at", *fields.features], fields
    ).filter("submitted_at IS NOT NULL")
    scored_feed_df = compute_log_odds(
        feed_df, ID_COL, f"{week_start('submitted_at')} AS week_start"
    )
    labelled_df = label_applications(
        scored_feed_df, load(spark, data_dir, "loan_outcomes")
    )
    # Historical rows form an extra group, identified by a null week_start.
    combined_df = labelled_df.unionByName(scored_history_df, allowMissingColumns=True)
    stack_args = ", ".join(
        f"{literal(model.name)}, z{i}" for i, model in enumerate(models)
    )
    scores_df = combined_df.selectExpr(
        "week_start",
        LABEL_COL,
        f"stack({len(models)}, {stack_args}) AS (model_name, z)",
    )
    predictions_df = scores_df.selectExpr(
        "*", "int(z > 0) AS prediction", f"{sigmoid('z')} AS prob_class_1"
    )
    group_cols = ["model_name", "week_start"]
    metrics_df = materialize(
        unpivot_metrics(
            compute_classification_metrics(predictions_df, group_cols), group_cols
        )
    )
    reference_df = metrics_df.filter("week_start IS NULL").drop("week_start")
    changes_df = compare_metrics(
        reference_df, metrics_df.filter("week_start IS NOT NULL"), thresholds
    )
    Output.of_job(spark, output_dir, "performance").table(
        "alerts.parquet", changes_df.filter("severity != 'none'")
    )
    return changes_df.drop("direction")
