"""Labelling of applications with loan outcomes, which arrive weeks later and may be corrected."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.fields import ID_COL, LABEL_COL, RAW_LABEL_COL
from loanloom.operators.outcomes import (
    build_loan_facts,
    merge_facts,
    filter_invalid_reports,
    filter_valid_reports,
    with_current_label,
)
from loanloom.operators.skew import join_lookup
from loanloom.sources.merged import MergeOnReadTable
from loanloom.sources.output import Output
from loanloom.sources.tables import load


def merge_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a batch of new applications and outcome reports into the labelled table and return it.

    The latest valid report determines the label. Invalid reports and reports with no matching
    application are quarantined; unmatched reports still apply if their application arrives in a
    later batch. The merge is idempotent.
    """
    output = Output.of_job(spark, output_dir, "outcomes")
    reports_df = load(spark, data_dir, "loan_outcomes")
    facts_df = build_loan_facts(
        load(spark, data_dir, "new_applications").select(ID_COL, "submitted_at"),
        reports_df,
    )
    table = MergeOnReadTable(
        spark, output.path("labelled_applications"), facts_df.schema, merge_facts
    )
    table.upsert(facts_df)
    loans_df = table.read()

    unknown_ids_df = loans_df.filter("is_known IS NULL").select(ID_COL)
    unmatched_df = join_lookup(
        filter_valid_reports(reports_df).distinct(),
        unknown_ids_df,
        [ID_COL],
        ["reported_at", RAW_LABEL_COL],
    )
    rejected_df = (
        filter_invalid_reports(reports_df)
        .selectExpr("*", "'unusable_label' AS reason")
        .unionByName(unmatched_df.selectExpr("*", "'unknown_application' AS reason"))
    )
    MergeOnReadTable(
        spark, output.path("quarantine"), rejected_df.schema, DataFrame.distinct
    ).upsert(rejected_df)
    return with_current_label(loans_df.filter("is_known")).select(
        ID_COL, "submitted_at", LABEL_COL, "reported_at", "was_corrected"
    )
