"""Shared loaders for raw and cleaned views of the input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanloom.fields import (
    FEATURES,
    ID_COL,
    LABEL_COL,
    RAW_LABEL_COL,
    STANDARD_FIELDS,
    Fields,
)
from loanloom.functions.sql import quoted
from loanloom.models.stored import LinearTerms
from loanloom.operators.cleaning import clean_strictly, clean_values, filter_labelled
from loanloom.operators.columns import get_existing_columns, require_columns
from loanloom.operators.summaries import parse_summaries
from loanloom.runtime import cached, limit_codegen_method_size, materialize, spread
from loanloom.sources.tables import load

LABELLED_FEATURES = (*FEATURES, RAW_LABEL_COL)

# Names of the stored linear models used for application scoring and request approval.
LIVE_MODEL = "best_model"
APPROVAL_MODEL = "api_model"

_MIN_DOCUMENT_BYTES_PER_TASK = 64 << 10


def _select_with_id(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return raw_df.selectExpr(
        ID_COL, *map(quoted, get_existing_columns(raw_df, dict.fromkeys(columns)))
    )


def raw_history(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = LABELLED_FEATURES
) -> DataFrame:
    """Load raw historical applications, selecting the ID and any of `columns` that exist."""
    return _select_with_id(load(spark, data_dir, "applications"), columns)


def raw_feed(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Load and deduplicate raw new applications, selecting the ID and any of `columns` that exist."""
    return _select_with_id(
        load(spark, data_dir, "new_applications"), columns
    ).distinct()


def history(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] | None = None,
    fields: Fields = STANDARD_FIELDS,
) -> DataFrame:
    """Load and clean historical applications (all `fields` by default), mapping the raw label to `target_bad`."""
    columns = [*fields.features, fields.label] if columns is None else columns
    raw_df = raw_history(spark, data_dir, columns)
    is_slow_to_parse = len(columns) >= len(FEATURES)
    return clean_values(
        spread(raw_df, ID_COL) if is_slow_to_parse else raw_df, fields=fields
    )


def load_labelled_history(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] | None = None,
    fields: Fields = STANDARD_FIELDS,
) -> DataFrame:
    """Load historical applications that have a raw or derived label."""
    columns_with_labels = [
        *(fields.features if columns is None else columns),
        fields.label,
        LABEL_COL,
    ]
    return filter_labelled(
        require_columns(
            history(spark, data_dir, columns_with_labels, fields), LABEL_COL
        )
    )


def load_clean_feed(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] | None = None,
    fields: Fields = STANDARD_FIELDS,
) -> DataFrame:
    """Load, deduplicate and clean new applications, selecting all features in `fields` by default."""
    return clean_values(
        raw_feed(spark, data_dir, fields.features if columns is None else columns),
        fields=fields,
    )


def load_training_rows(
    spark: SparkSession, data_dir: str, fields: Fields = STANDARD_FIELDS
) -> DataFrame:
    """Load historical applications, apply strict cleaning and materialize the result for reuse."""
    with limit_codegen_method_size(spark), cached(
        require_columns(history(spark, data_dir, fields=fields), LABEL_COL)
    ) as clean_df:
        return materialize(clean_strictly(clean_df, fields))


def repartition_documents(df: DataFrame, key: str) -> DataFrame:
    """Repartition CSV or JSON documents, which are expensive to parse relative to their compressed size."""
    return spread(df, key, _MIN_DOCUMENT_BYTES_PER_TASK)


def load_run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and parse the training run summaries."""
    return parse_summaries(
        repartition_documents(load(spark, data_dir, "run_summaries"), "summary_id")
    )


def load_linear_terms(
    spark: SparkSession, data_dir: str, model_name: str
) -> LinearTerms:
    """Load a stored linear model by name."""
    return LinearTerms.load(load(spark, data_dir, "model_terms"), model_name)
