"""Resolve late-arriving, duplicate and corrected outcome reports into one label per loan.

Each loan's reports are reduced to three timestamps: first report, latest good report and latest bad
report. These are merged with min and max, so the result is independent of report order, duplication
and batching, and loans with many reports are pre-aggregated map-side.
"""

from pyspark.sql import DataFrame

from loanloom.fields import ID_COL, LABEL_COL, RAW_LABEL_COL, RAW_LABEL_RULE
from loanloom.functions.parsing import parse_valid_value
from loanloom.operators.columns import aggregate

_REPORTED_LABEL = (
    f"(1 - {parse_valid_value(RAW_LABEL_RULE, f'string({RAW_LABEL_COL})')})"
)


def filter_invalid_reports(reports: DataFrame) -> DataFrame:
    """Return the reports whose raw label is neither 0 nor 1."""
    return reports.filter(f"{_REPORTED_LABEL} IS NULL")


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Return the reports whose raw label is 0 or 1."""
    return reports.filter(f"{_REPORTED_LABEL} IS NOT NULL")


def build_report_facts(reports: DataFrame) -> DataFrame:
    """Convert each valid report into a row of outcome timestamps for `merge_facts`."""
    valid_df = filter_valid_reports(reports).selectExpr(
        ID_COL, "reported_at", f"{_REPORTED_LABEL} AS label"
    )
    return valid_df.selectExpr(
        ID_COL,
        "reported_at AS first_reported_at",
        "if(label = 1, reported_at, NULL) AS last_bad_at",
        "if(label = 0, reported_at, NULL) AS last_good_at",
    )


def build_loan_facts(applications: DataFrame, reports: DataFrame) -> DataFrame:
    """Union applications, flagged `is_known`, with report facts. Aggregating the union avoids a join."""
    application_facts_df = applications.selectExpr("*", "true AS is_known")
    return application_facts_df.unionByName(
        build_report_facts(reports), allowMissingColumns=True
    )


def merge_facts(facts: DataFrame) -> DataFrame:
    """Aggregate facts to one row per loan, preserving the column names."""
    agg_exprs = {
        name: f"{'min' if name == 'first_reported_at' else 'max'}({name})"
        for name in facts.columns
        if name != ID_COL
    }
    return aggregate(facts, [ID_COL], **agg_exprs)


def with_current_label(loans: DataFrame) -> DataFrame:
    """Derive `target_bad`, `reported_at` and `was_corrected` from merged facts. Timestamp ties resolve to bad."""
    return loans.selectExpr(
        "*",
        "CASE WHEN last_bad_at >= coalesce(last_good_at, last_bad_at) THEN 1"
        f" WHEN last_good_at IS NOT NULL THEN 0 END AS {LABEL_COL}",
        "greatest(last_bad_at, last_good_at) AS reported_at",
        "last_bad_at IS NOT NULL AND last_good_at IS NOT NULL AS was_corrected",
    ).drop("last_bad_at", "last_good_at")


def label_applications(applications: DataFrame, reports: DataFrame) -> DataFrame:
    """Join already deduplicated applications to their current `target_bad`, dropping those with no outcome."""
    labels_df = with_current_label(merge_facts(build_report_facts(reports))).select(
        ID_COL, LABEL_COL
    )
    return applications.join(labels_df, ID_COL)
