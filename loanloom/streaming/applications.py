"""Sinks for the stream of new applications. All of them expect deduplicated input."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from loanloom.fields import ID_COL, Fields, FieldRule
from loanloom.operators.columns import aggregate, with_expressions
from loanloom.operators.drift import DriftThresholds, feature_tests
from loanloom.operators.quality import build_violation_count_exprs, count_valid_values
from loanloom.runtime import collect_bounded, run_concurrently, materialize
from loanloom.sources.formats import overwrite_partitions, write_table
from loanloom.sources.merged import (
    MergeOnReadTable,
    open_upsert_table,
    open_counter_table,
)
from loanloom.sources.output import Output
from loanloom.sources.storage import exists

EVENT_DATE = "date(coalesce(submitted_at, arrived_at)) AS event_date"
MAX_DAYS_PER_BATCH = 100_000


def _merge_summaries(rows: DataFrame) -> DataFrame:
    return aggregate(
        rows,
        ["event_date", "branch_id"],
        **{
            name: f"sum({name})"
            for name in ("total_predictions", "positive_predictions", "probability_sum")
        },
        min_probability="min(min_probability)",
        max_probability="max(max_probability)",
    )


class ScoreSink:
    """Appends scores and maintains a summary per day and branch."""

    def __init__(self, output: Output):
        self.scores = MergeOnReadTable(
            output.spark,
            output.path("scores"),
            f"{ID_COL} bigint, event_date date, branch_id bigint, prediction int, prob_class_1 double",
        )
        self.totals = MergeOnReadTable(
            output.spark,
            output.path("daily_summary"),
            "event_date date, branch_id bigint, total_predictions bigint, positive_predictions bigint,"
            " probability_sum double, min_probability double, max_probability double",
            _merge_summaries,
        )

    def __call__(self, scored: DataFrame, batch_no: int) -> None:
        probability_exprs = dict.fromkeys(
            ("probability_sum", "min_probability", "max_probability"), "prob_class_1"
        )
        row_summaries = with_expressions(
            scored,
            probability_exprs
            | {"total_predictions": "1", "positive_predictions": "prediction"},
        )
        run_concurrently(
            scored.sparkSession,
            lambda: self.scores.upsert(scored, batch_no),
            lambda: self.totals.upsert(row_summaries, batch_no),
        )

    def summary(self) -> DataFrame:
        """Return the current prediction summary per day and branch."""
        averaged = with_expressions(
            self.totals.read(),
            {"probability_sum": "probability_sum / total_predictions"},
        )
        return averaged.withColumnRenamed("probability_sum", "avg_probability")


def compute_quality_counts(
    applications: DataFrame, rules: Sequence[FieldRule], late_after: str = "1 HOUR"
) -> DataFrame:
    """Compute each parsed application's contribution to the daily counts in `open_daily_quality_table`."""
    violation_exprs = build_violation_count_exprs(rules)
    return with_expressions(applications, violation_exprs).selectExpr(
        ID_COL,
        EVENT_DATE,
        "1 AS row_count",
        f"if(arrived_at > submitted_at + INTERVAL {late_after}, 1, 0) AS late_rows",
        *violation_exprs,
        f"int({' + '.join(violation_exprs)} = 0) AS clean_rows",
    )


def open_daily_quality_table(output: Output) -> MergeOnReadTable:
    """Open the table that counts rows, late rows and rule violations per day."""
    count_columns = (
        "row_count",
        "late_rows",
        "missing_cells",
        "invalid_code_cells",
        "out_of_range_cells",
        "clean_rows",
    )
    return open_counter_table(
        output.spark, output.path("daily_quality"), "event_date date", count_columns
    )


class DriftSink:
    """Tests each day for drift against fixed reference counts, and retests it when more rows arrive.

    Only counts per day, feature and value are stored, and only the days in a batch are read and retested.
    """

    def __init__(
        self,
        output: Output,
        reference: DataFrame,
        thresholds: DriftThresholds,
        fields: Fields,
    ):
        self.output = output
        self.reference = reference
        self.thresholds = thresholds
        self.fields = fields
        key_schema = "event_date date, feature_name string, value double"
        self.counts = open_counter_table(
            output.spark, output.path("daily_counts"), key_schema, ["row_count"]
        )
        result_schema = StructType.fromDDL(
            "event_date date, feature_name string, test_name string, current_count bigint,"
            " test_statistic double, p_value double, drift_detected boolean, batch_no bigint"
        )
        self.tests = open_upsert_table(
            output.spark,
            output.path("daily_tests"),
            result_schema,
            ["event_date", "feature_name"],
        )

    def __call__(self, batch: DataFrame, batch_no: int) -> None:
        days = collect_bounded(
            batch.select("event_date").distinct(), MAX_DAYS_PER_BATCH, "days in a batch"
        )
        if not days:
            return
        self.counts.upsert(
            count_valid_values(batch, ["event_date"], self.fields.rules), batch_no
        )
        affected_counts = self.counts.read().filter(
            f"event_date IN ({', '.join(f'DATE {str(day)!r}' for (day,) in days)})"
        )
        current = materialize(affected_counts)
        continuous = self.fields.continuous
        categorical = self.fields.codes
        test_results = materialize(
            feature_tests(
                self.reference,
                current,
                ["event_date"],
                self.thresholds,
                continuous,
                categorical,
            )
        )
        self.tests.upsert(
            test_results.selectExpr("*", f"{batch_no}L AS batch_no"), batch_no
        )
        self._replace_alerts(
            test_results.filter("drift_detected"), {day for (day,) in days}
        )

    def _replace_alerts(self, alerts: DataFrame, days: set[date]) -> None:
        """Overwrite the alert partitions for the given days. New rows can clear alerts as well as raise them."""
        spark = self.output.spark
        path = self.output.path("alerts.parquet")
        for day in days.difference(
            day for (day,) in alerts.select("event_date").distinct().collect()
        ):
            if exists(spark, partition := f"{path}/event_date={day}") or not exists(
                spark, path
            ):
                write_table(alerts.drop("event_date").limit(0), partition)
        overwrite_partitions(alerts, path, "event_date")

    def results(self) -> DataFrame:
        """Return the latest drift test result for each day and feature."""
        return self.tests.read().drop("batch_no")
