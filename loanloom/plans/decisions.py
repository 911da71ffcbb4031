"""Batch validation and scoring of logged decision requests."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.fields import REQUEST_FIELDS
from loanloom.operators.requests import (
    DECISION_COLUMNS,
    get_accepted_applications,
    parse_and_validate_requests,
    add_decisions,
    get_rejected_applications,
)
from loanloom.plans.inputs import (
    APPROVAL_MODEL,
    repartition_documents,
    load_linear_terms,
)
from loanloom.runtime import cached, run_concurrently
from loanloom.sources.output import Output
from loanloom.sources.tables import load


def _load_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, deduplicate and validate requests.

    Requests with the same ID are exact duplicates, so a hash aggregation removes them without a sort.
    """
    return parse_and_validate_requests(
        repartition_documents(
            load(spark, data_dir, "score_requests").distinct(), "request_id"
        )
    )


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each application in the requests, writing valid ones as typed rows and quarantining the rest."""
    output = Output.of_job(spark, output_dir, "requests")
    with cached(_load_validated_requests(spark, data_dir)) as validated_df:
        accepted_df, rejected_df = run_concurrently(
            spark,
            lambda: output.table(
                "accepted.parquet", get_accepted_applications(validated_df)
            ),
            lambda: output.table(
                "quarantine.parquet", get_rejected_applications(validated_df)
            ),
        )
    return accepted_df.selectExpr(
        "request_id", "item_no", "true AS accepted", "'' AS reasons"
    ).union(rejected_df.selectExpr("request_id", "item_no", "false", "reasons"))


def decide_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = APPROVAL_MODEL,
) -> DataFrame:
    """Compute the approval probability, risk level and recommendation for each valid application."""
    output = Output.of_job(spark, output_dir, "decisions")
    model = load_linear_terms(spark, data_dir, model_name)
    with cached(_load_validated_requests(spark, data_dir)) as validated_df:
        scored_df = get_accepted_applications(
            add_decisions(validated_df, model.name, model.log_odds(REQUEST_FIELDS))
        )
        decisions_df, _ = run_concurrently(
            spark,
            lambda: output.table("decisions.parquet", scored_df),
            lambda: output.table(
                "quarantine.parquet", get_rejected_applications(validated_df)
            ),
        )
    return decisions_df.select("request_id", "item_no", *DECISION_COLUMNS)
