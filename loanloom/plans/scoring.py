"""Batch scoring and prediction explanations for new applications, using stored or trained models."""

import logging

from pyspark.sql import DataFrame, SparkSession

from loanloom.fields import ID_COL, SEED, STANDARD_FIELDS, Fields
from loanloom.functions.sql import quoted
from loanloom.models.classifier import Classifier
from loanloom.models.explain import (
    PERTURBATION_COUNT,
    linear_contributions,
    local_surrogates,
    tree_contributions,
)
from loanloom.models.export import to_leaf_model, to_linear_terms
from loanloom.models.linear import LinearClassifier
from loanloom.models.stored import LeafModel, with_binary_prediction
from loanloom.models.trees import TreeClassifier
from loanloom.operators.cleaning import Cleaner
from loanloom.operators.columns import (
    align_columns,
    get_existing_columns,
    with_expressions,
)
from loanloom.operators.imputation import impute_with_batch_medians
from loanloom.operators.metrics import summarise_predictions, with_prediction
from loanloom.operators.steps import Chain, load_step
from loanloom.plans.inputs import LIVE_MODEL, raw_feed, load_linear_terms
from loanloom.runtime import materialize, spread
from loanloom.sources.formats import validate_format
from loanloom.sources.output import Output
from loanloom.sources.tables import load

PREDICTION_COLUMNS = ("prediction", "prob_class_0", "prob_class_1", "binary_prediction")
_MIN_EXPLAIN_BYTES_PER_TASK = 8 << 10

logger = logging.getLogger(__name__)


def _deduplicate_and_copy_raw_columns(raw_df: DataFrame) -> DataFrame:
    """Deduplicate applications and copy the raw columns into an `input` struct that cleaning does not modify."""
    return raw_df.distinct().selectExpr("*", "struct(*) AS input")


def _write_predictions(
    scored_df: DataFrame, output: Output, output_format: str, **metadata
) -> DataFrame:
    predictions_df = output.table(
        f"predictions.{output_format}",
        scored_df.select("input.*", *PREDICTION_COLUMNS),
        output_format,
    )
    output.document(
        "prediction_summary",
        summarise_predictions(predictions_df).first().asDict() | metadata,
    )
    return predictions_df.selectExpr(
        *map(quoted, get_existing_columns(predictions_df, [ID_COL, "branch_id"])),
        *PREDICTION_COLUMNS,
    )


def score_applications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = LIVE_MODEL,
    threshold: float = 0.3,
    output_format: str = "parquet",
    fields: Fields = STANDARD_FIELDS,
) -> DataFrame:
    """Deduplicate new applications and score them with a stored linear model.

    Writes the input columns with the predictions, plus a summary that lists any model fields
    missing from the input. Rows with invalid values are never dropped.
    """
    validate_format(output_format)
    model = load_linear_terms(spark, data_dir, model_name)
    raw_df = load(spark, data_dir, "new_applications")
    if missing_fields := model.missing_fields(
        get_existing_columns(raw_df, fields.features)
    ):
        logger.warning(
            "The input lacks fields of %s: %s", model_name, ", ".join(missing_fields)
        )
    scored_df = model.score(
        Cleaner(fields=fields).transform(_deduplicate_and_copy_raw_columns(raw_df)),
        threshold,
        fields.features,
    )
    output = Output.of_job(spark, output_dir, "scoring")
    return _write_predictions(
        scored_df,
        output,
        output_format,
        model=model_name,
        threshold=threshold,
        missing_fields=missing_fields,
    )


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    model_path: str,
    output_dir: str | None = None,
    threshold: float = 0.5,
    output_format: str = "parquet",
) -> DataFrame:
    """Deduplicate raw new applications and score them with a saved model pipeline, including its preprocessing."""
    validate_format(output_format)
    scored_df = load_step(spark, model_path).transform(
        _deduplicate_and_copy_raw_columns(load(spark, data_dir, "new_applications"))
    )
    scored_df = with_binary_prediction(
        with_prediction(scored_df), threshold
    ).selectExpr("*", "1 - prob_class_1 AS prob_class_0")
    output = Output.of_job(spark, output_dir, "scoring")
    return _write_predictions(
        scored_df, output, output_format, model=model_path, threshold=threshold
    )


def _materialize_clean_feed(
    spark: SparkSession, data_dir: str, fields: Fields
) -> DataFrame:
    return materialize(
        Cleaner(fields=fields).transform(raw_feed(spark, data_dir, fields.features))
    )


def _load_trees_and_imputed_feed(
    spark: SparkSession, data_dir: str, fields: Fields
) -> tuple[LeafModel, DataFrame]:
    model = LeafModel.load(load(spark, data_dir, "model_leaves"), fields.features)
    return model, impute_with_batch_medians(
        _materialize_clean_feed(spark, data_dir, fields), fields.features
    )


def score_with_trees(
    spark: SparkSession, data_dir: str, fields: Fields = STANDARD_FIELDS
) -> DataFrame:
    """Score new applications with the stored boosted trees, imputing missing values with batch medians."""
    model, imputed_df = _load_trees_and_imputed_feed(spark, data_dir, fields)
    return model.score(imputed_df).select(
        ID_COL, "log_odds", "prob_class_1", "prediction"
    )


def _load_model_and_inputs(
    spark: SparkSession,
    data_dir: str,
    model_path: str,
    expected_type: type = Classifier,
) -> tuple[Classifier, DataFrame]:
    """Load a model.json pipeline and return its classifier and the feed transformed by its preprocessing steps."""
    *preprocessing_steps, model = load_step(spark, model_path).steps
    if not isinstance(model, expected_type):
        raise ValueError(
            f"{model_path} holds a {type(model).__name__}, not a {expected_type.__name__}"
        )
    preprocessed_df = Chain(preprocessing_steps).transform(
        load(spark, data_dir, "new_applications").distinct()
    )
    return model, materialize(
        align_columns(preprocessed_df, model.features, keep=[ID_COL])
    )


def explain_linear_scores(
    spark: SparkSession,
    data_dir: str,
    model_name: str = LIVE_MODEL,
    model_path: str | None = None,
    fields: Fields = STANDARD_FIELDS,
) -> DataFrame:
    """Decompose each linear score into a base value and per-feature contributions, in log-odds.

    Uses a stored linear model by default. With `model_path`, uses the saved model.json and its own features.
    """
    if not model_path:
        clean_df = _materialize_clean_feed(spark, data_dir, fields)
        return linear_contributions(
            clean_df, load_linear_terms(spark, data_dir, model_name), fields.features
        )
    model, features_df = _load_model_and_inputs(
        spark, data_dir, model_path, LinearClassifier
    )
    terms = to_linear_terms(model, model_path, dict(zip(model.features, model.means)))
    return linear_contributions(features_df, terms, model.features)


def explain_tree_scores(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    fields: Fields = STANDARD_FIELDS,
) -> DataFrame:
    """Decompose each tree model score into a base value and exact per-feature Shapley values.

    Uses the stored boosted trees by default. With `model_path`, uses the saved model.json and its own features.
    The base value and contributions sum to the log-odds for boosted trees, or to the probability for a forest.
    """
    if not model_path:
        leaf_model, imputed_df = _load_trees_and_imputed_feed(spark, data_dir, fields)
        return tree_contributions(imputed_df, leaf_model)
    model, features_df = _load_model_and_inputs(
        spark, data_dir, model_path, TreeClassifier
    )
    # Trained trees route nulls down the same branch as the largest values, so replace them with infinity.
    imputed_df = with_expressions(
        features_df,
        {name: f"coalesce({quoted(name)}, double('inf'))" for name in model.features},
    )
    return tree_contributions(imputed_df, to_leaf_model(model))


def explain_local_surrogates(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    variation_count: int = PERTURBATION_COUNT,
    seed: int = SEED,
    fields: Fields = STANDARD_FIELDS,
) -> DataFrame:
    """Explain each prediction with a local linear surrogate fitted to random perturbations of the application.

    Uses the stored boosted trees by default. With `model_path`, uses any saved model.json and its own features.
    """
    if model_path:
        model, features_df = _load_model_and_inputs(spark, data_dir, model_path)
    else:
        model, features_df = _load_trees_and_imputed_feed(spark, data_dir, fields)
    repartitioned_df = spread(features_df, ID_COL, _MIN_EXPLAIN_BYTES_PER_TASK)
    perturbed_probability_fn = (
        model.varied_probability if isinstance(model, LeafModel) else None
    )
    return local_surrogates(
        repartitioned_df,
        model.probability,
        model.features,
        variation_count,
        seed=seed,
        varied_probability=perturbed_probability_fn,
    )
