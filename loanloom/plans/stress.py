"""Model stress tests on synthetically perturbed data."""

import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from loanloom.fields import CONTINUOUS_FEATURES, FEATURES, ID_COL, LABEL_COL, SEED
from loanloom.functions.sql import literal
from loanloom.models.stored import LeafModel
from loanloom.operators.cleaning import Cleaner, filter_labelled
from loanloom.operators.columns import aggregate, require_columns, value_counts
from loanloom.operators.drift import (
    DEFAULT_THRESHOLDS,
    DriftThresholds,
    add_drift_verdicts,
    feature_tests,
    compare_metrics,
)
from loanloom.operators.imputation import impute_with_batch_medians
from loanloom.operators.metrics import (
    compute_classification_metrics,
    unpivot_metrics,
    with_prediction,
)
from loanloom.operators.perturbation import (
    NULL_RATE,
    MEAN_SHIFT,
    SCENARIOS,
    SWAP_FRACTION,
    VARIANCE_FACTOR,
    PerturbationStrengths,
    inject_nulls,
    scale_variances,
    shift_means,
    swap_codes,
)
from loanloom.operators.sampling import assign_split, get_test_rows, resample
from loanloom.operators.scaling import compute_moments
from loanloom.operators.steps import load_step
from loanloom.plans.inputs import history, load_training_rows
from loanloom.runtime import cached, run_concurrently, materialize, short_lived_copies
from loanloom.sources.formats import read_first_existing, read_table
from loanloom.sources.output import Output
from loanloom.sources.tables import load

_REFERENCE_SCENARIO = "reference"
_REPORTED_METRICS = {"accuracy": "accuracy", "f1": "weighted_f1", "auc": "roc_auc"}

# Adds `prediction` and `prob_class_1` to a DataFrame with no missing feature values.
Scorer = Callable[[DataFrame], DataFrame]

logger = logging.getLogger(__name__)


def shift_continuous_features(
    spark: SparkSession,
    data_dir: str,
    mean_shift: float = MEAN_SHIFT,
    variance_factor: float = VARIANCE_FACTOR,
) -> DataFrame:
    """Return the union of a mean-shifted and a variance-scaled copy of the continuous features."""
    history_df = history(spark, data_dir, CONTINUOUS_FEATURES)
    moments = compute_moments(history_df, CONTINUOUS_FEATURES)
    shifted_df = shift_means(history_df, moments, mean_shift).selectExpr(
        "'mean_shift' AS scenario", "*"
    )
    return shifted_df.union(
        scale_variances(history_df, moments, variance_factor).selectExpr(
            "'variance_change'", "*"
        )
    )


def blank_random_cells(
    spark: SparkSession, data_dir: str, rate: float = NULL_RATE, seed: int = SEED
) -> DataFrame:
    """Set a random fraction of each feature's values in the training data to null."""
    return inject_nulls(load_training_rows(spark, data_dir), rate, seed=seed)


def shift_random_codes(
    spark: SparkSession, data_dir: str, share: float = SWAP_FRACTION, seed: int = SEED
) -> DataFrame:
    """Replace a random fraction of each categorical feature in the training data with other codes of that feature."""
    return swap_codes(load_training_rows(spark, data_dir), share, seed=seed)


def _load_scorer(spark: SparkSession, data_dir: str, model_path: str | None) -> Scorer:
    if model_path and model_path.endswith(".json"):
        model = load_step(spark, model_path)
        return lambda imputed_df: with_prediction(model.transform(imputed_df))
    return LeafModel.load(
        read_table(spark, model_path)
        if model_path
        else load(spark, data_dir, "model_leaves")
    ).score


def _load_reference(
    spark: SparkSession, data_dir: str, paths: Sequence[str], seed: int
) -> DataFrame:
    if paths:
        cleaned_df = Cleaner(keep_forbidden=True).transform(
            read_first_existing(spark, paths)
        )
        labelled_df = filter_labelled(require_columns(cleaned_df, ID_COL, LABEL_COL))
    else:
        labelled_df = load_training_rows(spark, data_dir)
    reference_df = get_test_rows(assign_split(labelled_df, 0.5, seed))
    return materialize(reference_df.selectExpr(ID_COL, *FEATURES, LABEL_COL))


def _score_scenarios(
    reference_df: DataFrame,
    sample_df: DataFrame,
    scorer: Scorer,
    scenarios: Sequence[str],
    strengths: PerturbationStrengths,
    seed: int,
    output: Output,
) -> DataFrame:
    """Score the reference data and each scenario's perturbed sample, preserving nulls for the drift tests."""
    moments = compute_moments(reference_df, CONTINUOUS_FEATURES)

    def score(name: str, df: DataFrame) -> DataFrame:
        scored = scorer(
            impute_with_batch_medians(
                df.selectExpr("*", f"struct({', '.join(FEATURES)}) AS unfilled")
            )
        )
        return scored.selectExpr(
            f"{literal(name)} AS scenario",
            "unfilled.*",
            LABEL_COL,
            "prediction",
            "prob_class_1",
        )

    def try_score_scenario(name: str) -> DataFrame | None:
        try:
            return score(
                name, SCENARIOS[name](sample_df, moments, strengths, seed, "draw_no")
            )
        except Exception as error:
            logger.exception("Scenario %s failed", name)
            output.document(f"{name}/results", {"scenario": name, "error": str(error)})
            return None

    actions = [
        partial(score, _REFERENCE_SCENARIO, reference_df),
        *(partial(try_score_scenario, name) for name in scenarios),
    ]
    return reduce(
        DataFrame.union,
        (df for df in run_concurrently(output.spark, *actions) if df is not None),
    )


def _split_reference_and_perturbed(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_reference = f"scenario = {literal(_REFERENCE_SCENARIO)}"
    materialized_df = materialize(df)
    return materialized_df.filter(is_reference).drop(
        "scenario"
    ), materialized_df.filter(f"NOT {is_reference}")


def _build_nested_results(
    scored_df: DataFrame, thresholds: DriftThresholds
) -> DataFrame:
    """Return one row per scenario with its drift verdict and the `tests`, `metrics` and `alerts` arrays."""
    group_cols = ["scenario"]
    counts_df = value_counts(scored_df, FEATURES, group_cols)
    metrics_df = unpivot_metrics(
        compute_classification_metrics(scored_df, group_cols), group_cols
    )
    tests_df, comparison_df = run_concurrently(
        scored_df.sparkSession,
        lambda: materialize(
            feature_tests(
                *_split_reference_and_perturbed(counts_df), group_cols, thresholds
            )
        ),
        lambda: compare_metrics(
            *_split_reference_and_perturbed(metrics_df), thresholds
        ),
    )

    def nest_rows(df: DataFrame, output_col: str) -> DataFrame:
        struct_expr = f"struct({', '.join(df.drop(*group_cols).columns)})"
        return aggregate(
            df, group_cols, **{output_col: f"sort_array(collect_list({struct_expr}))"}
        )

    nested_df = nest_rows(comparison_df, "metrics").join(
        nest_rows(tests_df, "tests"), group_cols, "left"
    )
    verdicts_df = add_drift_verdicts(nested_df, tests_df, group_cols, thresholds)
    return verdicts_df.selectExpr(
        "*", "filter(metrics, metric -> metric.severity != 'none') AS alerts"
    )


def _consolidate_results(results_df: DataFrame, reference_count: int) -> DataFrame:
    metric_exprs = (
        f"get(filter(metrics, metric -> metric.metric_name = '{metric}'), 0).{dataset}_value AS {dataset}_{alias}"
        for alias, metric in _REPORTED_METRICS.items()
        for dataset in ("reference", "current")
    )
    return results_df.selectExpr(
        "scenario",
        f"{reference_count}L AS reference_rows",
        "drifted_features",
        "drift_detected",
        "severity",
        *metric_exprs,
        "size(alerts) AS alert_count",
        "severity = 'high' OR size(alerts) > 0 AS critical",
    )


def drift_scenario_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scenarios: Sequence[str] = ("mean_shift", "missing_values", "combined"),
    reference_paths: Sequence[str] = (),
    model_path: str | None = None,
    thresholds: DriftThresholds = DEFAULT_THRESHOLDS,
    seed: int = SEED,
    sample_size: int | None = None,
    strengths: PerturbationStrengths = PerturbationStrengths(),
) -> DataFrame:
    """Stress-test a model on perturbed resamples of reference data, test for drift and consolidate the alerts.

    The reference is a stratified 50% split of the first existing table in `reference_paths`, or of the
    training data by default. `model_path` points to a saved model.json or a table of tree leaves and
    defaults to the stored tree model. All scenarios perturb the same resample of `sample_size` rows, which
    defaults to and is capped at the reference row count. A failed scenario is reported in its result file
    and skipped.
    """
    if unknown := [name for name in scenarios if name not in SCENARIOS]:
        raise ValueError(
            f"Unknown scenarios {unknown}; choose from {', '.join(SCENARIOS)}"
        )
    output = Output.of_job(spark, output_dir, "drift_scenarios")
    scorer = _load_scorer(spark, data_dir, model_path)
    with short_lived_copies():
        reference_df = _load_reference(spark, data_dir, reference_paths, seed)
        sample_df = materialize(resample(reference_df, sample_size, seed))
        with cached(
            _score_scenarios(
                reference_df, sample_df, scorer, scenarios, strengths, seed, output
            )
        ) as scored_df:
            results_df = materialize(_build_nested_results(scored_df, thresholds))
        for result in results_df.collect():
            output.document(f"{result.scenario}/results", result.asDict(recursive=True))
        return output.table(
            "consolidated.parquet",
            _consolidate_results(results_df, reference_df.count()),
        )
