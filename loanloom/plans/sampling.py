"""Reproducible splits, folds and samples of the applications."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.fields import AMOUNT_COL, FEATURES, ID_COL, LABEL_COL, SEED
from loanloom.operators.cleaning import clean_values
from loanloom.operators.columns import get_existing_columns
from loanloom.operators.sampling import (
    FOLD_COUNT,
    TEST_FRACTION,
    assign_folds,
    assign_split,
    sample_distinct_keys,
    resample,
)
from loanloom.plans.inputs import load_labelled_history
from loanloom.sources.tables import load


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split the labelled applications into train and test sets, stratified by label."""
    return assign_split(load_labelled_history(spark, data_dir, ()), test_share, seed)


def stratified_folds(
    spark: SparkSession, data_dir: str, fold_count: int = FOLD_COUNT, seed: int = SEED
) -> DataFrame:
    """Assign the labelled applications to cross-validation folds, stratified by label."""
    return assign_folds(load_labelled_history(spark, data_dir, ()), fold_count, seed)


def bootstrap_sample(
    spark: SparkSession, data_dir: str, draw_count: int | None = None, seed: int = SEED
) -> DataFrame:
    """Resample the labelled applications with replacement. The sample size defaults to the row count."""
    return resample(
        load_labelled_history(spark, data_dir, [AMOUNT_COL]), draw_count, seed
    ).select("draw_no", ID_COL, AMOUNT_COL, LABEL_COL)


def background_sample(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = SEED
) -> DataFrame:
    """Sample distinct new applications as a background dataset for model explanations."""
    raw_df = load(spark, data_dir, "new_applications")
    return clean_values(
        sample_distinct_keys(
            raw_df.selectExpr(ID_COL, *get_existing_columns(raw_df, FEATURES)),
            size,
            seed,
        )
    )
