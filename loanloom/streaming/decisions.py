"""Streaming sink for decision requests."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from loanloom.fields import REQUEST_FIELDS
from loanloom.models.stored import LinearTerms
from loanloom.operators.requests import (
    DECISION_COLUMNS,
    get_accepted_applications,
    parse_and_validate_requests,
    add_decisions,
    get_rejected_applications,
)
from loanloom.runtime import cached, run_concurrently
from loanloom.sources.merged import MergeOnReadTable
from loanloom.sources.output import Output

_APPLICATION_SCHEMA = "request_id bigint, item_no int, received_at timestamp_ntz"
_DECISIONS_SCHEMA = (
    f"{_APPLICATION_SCHEMA}, prediction int, probability double, risk_level string, recommendation string,"
    " model_name string, decided_at timestamp"
)
_REJECTIONS_SCHEMA = f"{_APPLICATION_SCHEMA}, reasons string, rejected_json string"


class DecisionSink:
    """Appends decisions and quarantines invalid applications. The model is reloaded for each batch."""

    def __init__(self, output: Output, load_model: Callable[[], LinearTerms]):
        self.load_model = load_model
        self.decisions = MergeOnReadTable(
            output.spark, output.path("decisions"), _DECISIONS_SCHEMA
        )
        self.quarantine = MergeOnReadTable(
            output.spark, output.path("quarantine"), _REJECTIONS_SCHEMA
        )

    def __call__(self, requests: DataFrame, batch_no: int) -> None:
        model = self.load_model()
        with cached(parse_and_validate_requests(requests)) as validated:
            decisions = get_accepted_applications(
                add_decisions(validated, model.name, model.log_odds(REQUEST_FIELDS))
            )
            run_concurrently(
                requests.sparkSession,
                lambda: self.decisions.upsert(decisions, batch_no),
                lambda: self.quarantine.upsert(
                    get_rejected_applications(validated), batch_no
                ),
            )

    def answers(self) -> DataFrame:
        """Return every processed application with its decision or rejection reasons."""
        common_columns = ("request_id", "item_no", "received_at")
        accepted = self.decisions.read().selectExpr(
            *common_columns, "true AS accepted", "'' AS reasons", *DECISION_COLUMNS
        )
        rejected = self.quarantine.read().selectExpr(
            *common_columns, "false AS accepted", "reasons"
        )
        return accepted.unionByName(rejected, allowMissingColumns=True)
