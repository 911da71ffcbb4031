"""Parsing, validation and scoring of JSON requests for the decision service."""

from pyspark.sql import DataFrame

from loanloom.fields import REQUEST_FIELDS, REQUEST_RULES
from loanloom.functions.arithmetic import sigmoid
from loanloom.functions.decisions import recommendation, risk_level
from loanloom.functions.documents import opens_with, parse_document
from loanloom.functions.sql import literal
from loanloom.operators.cleaning import clean_values

DECISION_COLUMNS = ("prediction", "probability", "risk_level", "recommendation")


def parse_and_validate_requests(requests_df: DataFrame) -> DataFrame:
    """Parse and validate `body_json`, an object or an array of objects, into one row per application.

    Each row has a 1-based `item_no`, the valid request field values, `reasons` listing the
    invalid fields, an `accepted` flag, and any rejected payload in `rejected_json`. A malformed
    body produces one row with `item_no` 0 and the reason 'body'.
    """
    passthrough_cols = [name for name in requests_df.columns if name != "body_json"]
    items_expr = (
        f"CASE WHEN body IS NULL THEN NULL WHEN {opens_with('body_json', '{')} THEN array(body)"
        f" WHEN {opens_with('body_json', '[')} THEN CAST(body AS array<variant>) END"
    )
    parsed_df = requests_df.selectExpr(
        "*", f"{parse_document('body_json')} AS body"
    ).selectExpr("*", f"{items_expr} AS items")
    flagged_df = parsed_df.selectExpr(
        *passthrough_cols,
        "items IS NULL AS is_unreadable",
        "if(items IS NULL, body_json, NULL) AS unreadable_text",
        "items",
    )
    # posexplode_outer retains malformed bodies and stops the optimizer from parsing twice to filter out empty arrays.
    applications_df = flagged_df.selectExpr(
        *passthrough_cols,
        "is_unreadable",
        "unreadable_text",
        "posexplode_outer(items) AS (position, item)",
    ).filter("is_unreadable OR position IS NOT NULL")
    raw_fields_df = applications_df.selectExpr(
        "*",
        *(
            f"try_variant_get(item, '$.{name}', 'string') AS {name}"
            for name in REQUEST_FIELDS
        ),
    )
    cleaned_df = clean_values(raw_fields_df, REQUEST_RULES)
    invalid_fields_sql = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in REQUEST_FIELDS
    )
    return cleaned_df.selectExpr(
        "*",
        f"if(is_unreadable, 'body', concat_ws(',', {invalid_fields_sql})) AS reasons",
    ).selectExpr(
        *passthrough_cols,
        "coalesce(position + 1, 0) AS item_no",
        "reasons = '' AS accepted",
        "reasons",
        *REQUEST_FIELDS,
        "if(reasons = '', NULL, coalesce(unreadable_text, to_json(item))) AS rejected_json",
    )


def get_accepted_applications(validated_df: DataFrame) -> DataFrame:
    """Return the applications accepted by `parse_and_validate_requests` as a typed table."""
    return validated_df.filter("accepted").drop("accepted", "reasons", "rejected_json")


def get_rejected_applications(validated_df: DataFrame) -> DataFrame:
    """Return the bodies and applications rejected by `parse_and_validate_requests`, with reasons and payloads."""
    return validated_df.filter("NOT accepted").drop("accepted", *REQUEST_FIELDS)


def add_decisions(
    validated_df: DataFrame, model_name: str, approval_log_odds: str
) -> DataFrame:
    """Add `DECISION_COLUMNS` (null for rejected rows), the model name and the decision timestamp."""
    scored_df = validated_df.selectExpr(
        "*", f"if(accepted, {approval_log_odds}, NULL) AS _log_odds"
    )
    scored_df = scored_df.selectExpr("*", f"{sigmoid('_log_odds')} AS _chance")
    return scored_df.selectExpr(
        *validated_df.columns,
        "int(_log_odds > 0) AS prediction",
        "round(_chance, 4) AS probability",
        f"{risk_level('_chance')} AS risk_level",
        f"{recommendation('_log_odds > 0', '_chance')} AS recommendation",
        f"{literal(model_name)} AS model_name",
        "current_timestamp() AS decided_at",
    )
