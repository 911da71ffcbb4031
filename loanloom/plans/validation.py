"""Data quality reports for the application history."""

import logging

from pyspark.sql import DataFrame, SparkSession

from loanloom.fields import ID_COL, STANDARD_FIELDS, Fields
from loanloom.operators.columns import absent, get_existing_columns
from loanloom.operators.duplicates import find_duplicate_applicants
from loanloom.operators.quality import (
    profile_fields,
    find_invalid_codes,
    count_missing_values,
    summarise_quality_by_group,
    validation_report,
)
from loanloom.plans.inputs import history
from loanloom.sources.output import Output
from loanloom.sources.tables import load

logger = logging.getLogger(__name__)


def validate_applications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fields: Fields = STANDARD_FIELDS,
) -> DataFrame:
    """Count the blank, non-numeric, out-of-range, fractional and valid values in each raw field.

    The JSON report also lists any missing required columns.
    """
    raw_df = load(spark, data_dir, "applications")
    required_cols = [*fields.features, fields.label]
    if missing_cols := absent(raw_df, required_cols):
        logger.warning("Required columns are absent: %s", ", ".join(missing_cols))
    profile_df = profile_fields(raw_df, [*fields.rules, fields.label_rule])
    report = validation_report(raw_df, profile_df, required_cols)
    Output.of_job(spark, output_dir, "validation").document("validation_report", report)
    return profile_df


def invalid_code_values(
    spark: SparkSession, data_dir: str, fields: Fields = STANDARD_FIELDS
) -> DataFrame:
    """List the invalid codes in each categorical field with their frequencies."""
    return find_invalid_codes(
        load(spark, data_dir, "applications"), [*fields.rules, fields.label_rule]
    )


def most_missing_fields(
    spark: SparkSession,
    data_dir: str,
    count: int = 10,
    fields: Fields = STANDARD_FIELDS,
) -> DataFrame:
    """Return the top `count` fields ranked by number of missing or invalid values."""
    history_df = history(spark, data_dir, fields=fields).drop(ID_COL)
    return count_missing_values(history_df, history_df.columns).filter(
        f"missing_count > 0 AND rank_no <= {int(count)}"
    )


def duplicate_groups(
    spark: SparkSession, data_dir: str, fields: Fields = STANDARD_FIELDS
) -> DataFrame:
    """Find duplicate applicants, ignoring formatting differences, and flag conflicting labels."""
    history_df = history(spark, data_dir, fields=fields)
    return find_duplicate_applicants(
        history_df, get_existing_columns(history_df, fields.features)
    )


def quality_by_branch(
    spark: SparkSession, data_dir: str, fields: Fields = STANDARD_FIELDS
) -> DataFrame:
    """Summarise missing values, duplicates and class balance per submitting branch."""
    history_df = history(
        spark, data_dir, ["branch_id", *fields.features, fields.label], fields
    )
    return summarise_quality_by_group(history_df, "branch_id", fields.features)
