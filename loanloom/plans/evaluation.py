"""Evaluation of previously trained models from their holdout predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.operators import metrics
from loanloom.sources.output import Output
from loanloom.sources.tables import load

MODEL_KEY_COLUMNS = ("evaluation_id", "model_name")


def _load_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "holdout_scores").filter("fold_no = 0")


def evaluate_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each model's test metrics and write them as JSON and as a ranked CSV comparison."""
    output = Output.of_job(spark, output_dir, "evaluation")
    metrics_df = metrics.compute_classification_metrics(
        _load_test_scores(spark, data_dir), MODEL_KEY_COLUMNS
    )
    metrics_df = output.table("evaluation_results.json", metrics_df, "json")
    output.table(
        "model_comparison.csv",
        metrics_df.orderBy(F.desc("average_precision"), *MODEL_KEY_COLUMNS),
        "csv",
    )
    return metrics_df


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix on its test set."""
    return metrics.confusion_matrix(
        _load_test_scores(spark, data_dir), MODEL_KEY_COLUMNS
    )


def classification_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class and averaged precision, recall and F1 on each model's test set."""
    return metrics.classification_report(
        _load_test_scores(spark, data_dir), MODEL_KEY_COLUMNS
    )


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve, with one point per distinct score."""
    return metrics.roc_curve(
        metrics.compute_curve_points(
            _load_test_scores(spark, data_dir), MODEL_KEY_COLUMNS
        ),
        MODEL_KEY_COLUMNS,
    )


def precision_recall_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall at every possible decision threshold."""
    return metrics.precision_recall_curve(
        metrics.compute_curve_points(
            _load_test_scores(spark, data_dir), MODEL_KEY_COLUMNS
        ),
        MODEL_KEY_COLUMNS,
    )


def cross_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the mean and variability of four metrics across each model's cross-validation folds."""
    return metrics.summarise_folds(
        load(spark, data_dir, "holdout_scores").filter("fold_no > 0"), MODEL_KEY_COLUMNS
    )


def select_best_model(
    spark: SparkSession, data_dir: str, include_tuned: bool = False
) -> DataFrame:
    """Select each evaluation's best models by average precision and by ROC AUC, excluding tuned ones by default."""
    metrics_df = metrics.compute_classification_metrics(
        _load_test_scores(spark, data_dir), MODEL_KEY_COLUMNS
    )
    return metrics.select_best_models(metrics_df, ["evaluation_id"], include_tuned)


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each model's predictions across all holdout rows. Labels are not required."""
    return metrics.summarise_predictions(
        load(spark, data_dir, "holdout_scores"), MODEL_KEY_COLUMNS
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheaply estimate ROC AUC (within 0.005) and average precision (within 0.01) for very large test sets."""
    return metrics.estimate_ranking_metrics(
        _load_test_scores(spark, data_dir), MODEL_KEY_COLUMNS
    )
