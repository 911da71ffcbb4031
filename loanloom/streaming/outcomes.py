"""Sinks that derive labels from outcome reports and match them with scores to track accuracy."""

from pyspark.sql import DataFrame

from loanloom.fields import ID_COL, LABEL_COL
from loanloom.operators.outcomes import (
    merge_facts,
    build_report_facts,
    filter_invalid_reports,
    with_current_label,
)
from loanloom.runtime import cached, run_concurrently
from loanloom.sources.merged import (
    MergeOnReadTable,
    build_range_predicate,
    open_counter_table,
)
from loanloom.sources.output import Output
from loanloom.sources.tables import get_table_schema

_FACTS_SCHEMA = "first_reported_at timestamp_ntz, last_bad_at timestamp_ntz, last_good_at timestamp_ntz"

# Confusion matrix cells, each mapped to its (true label, predicted label) pair.
_CONFUSION_CELLS = {
    "true_positives": (1, 1),
    "false_positives": (0, 1),
    "true_negatives": (0, 0),
    "false_negatives": (1, 0),
}


class LabelSink:
    """Upserts each loan's current label and quarantines invalid reports."""

    def __init__(self, output: Output):
        self.loans = MergeOnReadTable(
            output.spark,
            output.path("labels"),
            f"{ID_COL} bigint, {_FACTS_SCHEMA}",
            merge_facts,
        )
        self.quarantine = MergeOnReadTable(
            output.spark,
            output.path("quarantine"),
            get_table_schema("loan_outcomes"),
            DataFrame.distinct,
        )

    def __call__(self, reports: DataFrame, batch_no: int) -> None:
        run_concurrently(
            reports.sparkSession,
            lambda: self.loans.upsert(build_report_facts(reports), batch_no),
            lambda: self.quarantine.upsert(filter_invalid_reports(reports), batch_no),
        )

    def labels(self) -> DataFrame:
        """Return the current label for each loan with a valid report."""
        return with_current_label(self.loans.read()).select(
            ID_COL, LABEL_COL, "reported_at", "first_reported_at"
        )


def _compute_weekly_deltas(loans: DataFrame, sign: int) -> DataFrame:
    delta_exprs = (
        f"if({LABEL_COL} = {y_true} AND prediction = {y_pred}, {sign}, 0) AS {name}"
        for name, (y_true, y_pred) in _CONFUSION_CELLS.items()
    )
    return with_current_label(loans.filter("is_known")).selectExpr(
        "week_start", f"{sign} AS scored_rows", *delta_exprs
    )


class AccuracySink:
    """Maintains weekly confusion matrices from a combined stream of scores and outcomes (`build_loan_facts`).

    For each loan in a batch, its previous contribution is retracted and its updated contribution
    is added. Scores and outcomes can therefore arrive in any order, be duplicated or be corrected.
    """

    def __init__(self, output: Output):
        schema = f"{ID_COL} bigint, week_start date, prediction int, is_known boolean, {_FACTS_SCHEMA}"
        self.loans = MergeOnReadTable(
            output.spark,
            output.path("matched_loans"),
            schema,
            merge_facts,
            sort_by=ID_COL,
        )
        count_columns = ["scored_rows", *_CONFUSION_CELLS]
        self.weeks = open_counter_table(
            output.spark, output.path("weekly_counts"), "week_start date", count_columns
        )

    def __call__(self, facts: DataFrame, batch_no: int) -> None:
        with cached(merge_facts(facts)) as updates:
            history_in_range = self.loans.changes_before(batch_no).filter(
                build_range_predicate(updates, ID_COL)
            )
            before = merge_facts(history_in_range.join(updates, ID_COL, "left_semi"))
            after = merge_facts(before.unionByName(updates))
            run_concurrently(
                facts.sparkSession,
                lambda: self.loans.upsert(updates, batch_no),
                lambda: self.weeks.upsert(
                    _compute_weekly_deltas(after, 1).union(
                        _compute_weekly_deltas(before, -1)
                    ),
                    batch_no,
                ),
            )

    def weekly_accuracy(self) -> DataFrame:
        """Return the current weekly counts with the accuracy over each week's labelled loans."""
        accuracy = f"try_divide(true_positives + true_negatives, {' + '.join(_CONFUSION_CELLS)}) AS accuracy"
        return self.weeks.read().selectExpr("*", accuracy)
