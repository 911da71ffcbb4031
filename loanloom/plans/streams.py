"""Streaming jobs. Each resumes from `output_dir` and returns its stored result once it has caught up."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.fields import ID_COL, STANDARD_FIELDS, Fields
from loanloom.functions.arithmetic import week_start
from loanloom.operators.cleaning import clean_values, parse_numbers
from loanloom.operators.drift import DEFAULT_THRESHOLDS, DriftThresholds
from loanloom.operators.outcomes import build_loan_facts
from loanloom.operators.quality import count_valid_values
from loanloom.plans.inputs import (
    APPROVAL_MODEL,
    LIVE_MODEL,
    raw_history,
    load_linear_terms,
)
from loanloom.sources.formats import read_table
from loanloom.sources.output import Output
from loanloom.sources.storage import exists
from loanloom.sources.tables import load_stream
from loanloom.streaming.applications import (
    EVENT_DATE,
    DriftSink,
    ScoreSink,
    open_daily_quality_table,
    compute_quality_counts,
)
from loanloom.streaming.decisions import DecisionSink
from loanloom.streaming.outcomes import AccuracySink, LabelSink
from loanloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    deduplicate_stream,
    run_stream,
)


def _load_feed_stream(
    spark: SparkSession, data_dir: str, pace: TriggerConfig, fields: Fields
) -> DataFrame:
    return load_stream(
        spark, data_dir, "new_applications", pace.files_per_batch, fields.features
    )


def _score_feed_stream(
    spark: SparkSession,
    data_dir: str,
    model_name: str,
    pace: TriggerConfig,
    fields: Fields,
) -> DataFrame:
    clean_df = clean_values(
        _load_feed_stream(spark, data_dir, pace, fields), fields=fields
    )
    return load_linear_terms(spark, data_dir, model_name).score(
        clean_df, features=fields.features
    )


def stream_decide_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = APPROVAL_MODEL,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate, validate and score incoming requests, always using the latest stored model."""
    output = Output.of_job(spark, output_dir, "live_decisions")
    sink = DecisionSink(output, lambda: load_linear_terms(spark, data_dir, model_name))
    requests_df = load_stream(spark, data_dir, "score_requests", pace.files_per_batch)
    run_stream(deduplicate_stream(requests_df, "request_id"), sink, output, pace)
    return sink.answers()


def stream_score_applications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = LIVE_MODEL,
    pace: TriggerConfig = AVAILABLE_NOW,
    fields: Fields = STANDARD_FIELDS,
) -> DataFrame:
    """Score and deduplicate incoming applications, maintaining a prediction summary per day and branch."""
    output = Output.of_job(spark, output_dir, "live_scores")
    sink = ScoreSink(output)
    scores_df = _score_feed_stream(
        spark, data_dir, model_name, pace, fields
    ).selectExpr(ID_COL, EVENT_DATE, "branch_id", "prediction", "prob_class_1")
    run_stream(deduplicate_stream(scores_df, ID_COL), sink, output, pace)
    return sink.summary()


def stream_validate_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    fields: Fields = STANDARD_FIELDS,
) -> DataFrame:
    """Maintain daily counts of rule violations and late-arriving rows in the feed."""
    output = Output.of_job(spark, output_dir, "live_quality")
    table = open_daily_quality_table(output)
    counts_df = compute_quality_counts(
        parse_numbers(
            _load_feed_stream(spark, data_dir, pace, fields), fields.features
        ),
        fields.rules,
    )
    run_stream(deduplicate_stream(counts_df, ID_COL), table.upsert, output, pace)
    return table.read()


def stream_drift_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: DriftThresholds = DEFAULT_THRESHOLDS,
    pace: TriggerConfig = AVAILABLE_NOW,
    fields: Fields = STANDARD_FIELDS,
) -> DataFrame:
    """Monitor the feed for daily drift against the historical baseline saved on the stream's first run."""
    output = Output.of_job(spark, output_dir, "live_drift")
    if exists(spark, output.path("reference_counts.parquet/_SUCCESS")):
        reference_df = read_table(spark, output.path("reference_counts.parquet"))
    else:
        counts_df = count_valid_values(
            raw_history(spark, data_dir, fields.features), rules=fields.rules
        )
        reference_df = output.table("reference_counts.parquet", counts_df)
    sink = DriftSink(output, reference_df, thresholds, fields)
    feed_df = _load_feed_stream(spark, data_dir, pace, fields).filter(
        "submitted_at IS NOT NULL"
    )
    daily_df = feed_df.selectExpr(
        ID_COL, "date(submitted_at) AS event_date", *fields.features
    )
    run_stream(deduplicate_stream(daily_df, ID_COL), sink, output, pace)
    return sink.results()


def stream_outcome_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each loan's latest label from the stream of outcome reports."""
    output = Output.of_job(spark, output_dir, "live_labels")
    sink = LabelSink(output)
    run_stream(
        load_stream(spark, data_dir, "loan_outcomes", pace.files_per_batch),
        sink,
        output,
        pace,
    )
    return sink.labels()


def stream_live_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = LIVE_MODEL,
    pace: TriggerConfig = AVAILABLE_NOW,
    fields: Fields = STANDARD_FIELDS,
) -> DataFrame:
    """Track the live model's weekly accuracy by matching predictions to outcomes, however late they arrive."""
    output = Output.of_job(spark, output_dir, "live_accuracy")
    sink = AccuracySink(output)
    scored_df = _score_feed_stream(spark, data_dir, model_name, pace, fields).filter(
        "submitted_at IS NOT NULL"
    )
    predictions_df = scored_df.selectExpr(
        ID_COL, f"{week_start('submitted_at')} AS week_start", "prediction"
    )
    reports_df = load_stream(spark, data_dir, "loan_outcomes", pace.files_per_batch)
    run_stream(build_loan_facts(predictions_df, reports_df), sink, output, pace)
    return sink.weekly_accuracy()
