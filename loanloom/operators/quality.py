"""Read-only data quality metrics for raw and cleaned applications."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanloom.fields import (
    APPLICATION_RULES,
    FEATURE_RULES,
    FEATURES,
    ID_COL,
    LABEL_COL,
    REQUIRED_COLUMNS,
    FieldRule,
)
from loanloom.functions.parsing import is_allowed, number, trim_whitespace
from loanloom.functions.sql import array_of, count_true, literal, literal_at, quoted
from loanloom.operators.columns import absent, aggregate, get_existing_columns
from loanloom.operators.duplicates import count_duplicates
from loanloom.runtime import run_concurrently, create_small_table

CELL_KINDS = ("blank", "not_numeric", "below", "above", "fraction", "valid")


def _get_applicable_rules(
    raw_df: DataFrame, rules: Sequence[FieldRule]
) -> list[FieldRule]:
    return [rule for rule in rules if rule.name in raw_df.columns]


def _count_raw_values(
    raw_df: DataFrame, rules: Sequence[FieldRule], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the count (`size`), parsed `number` and `kind` of each distinct raw string per group and `field_name`.

    `kind` is one of `CELL_KINDS`. Fields have low cardinality, so aggregating first avoids most of the parsing.
    """
    raw_values_expr = f"CAST({array_of(f'string({quoted(rule.name)})' for rule in rules)} AS array<string>)"
    long_df = raw_df.selectExpr(
        *group_cols, f"posexplode({raw_values_expr}) AS (position, text)"
    )
    counts_df = aggregate(long_df, [*group_cols, "position", "text"], size="count(*)")
    conditions = (
        f"coalesce({trim_whitespace('text')}, '') = ''",
        "number IS NULL",
        f"number < {literal_at((rule.low for rule in rules), 'position')}",
        f"number > {literal_at((rule.high for rule in rules), 'position')}",
        f"number != rint(number) AND {literal_at((rule.whole for rule in rules), 'position')}",
        "true",
    )
    # Referencing the count stops the optimizer from pushing later filters, and their parsing, below the aggregation.
    return counts_df.selectExpr(
        "*", f"if(size > 0, {number('text')}, NULL) AS number"
    ).selectExpr(
        *group_cols,
        f"string({literal_at((rule.name for rule in rules), 'position')}) AS field_name",
        "size",
        "number",
        f"CASE {' '.join(f'WHEN {cond} THEN {kind!r}' for cond, kind in zip(conditions, CELL_KINDS))} END AS kind",
    )


def count_valid_values(
    raw_df: DataFrame,
    group_cols: Sequence[str] = (),
    rules: Sequence[FieldRule] = FEATURE_RULES,
) -> DataFrame:
    """Return the `value_counts` of a raw table's features after cleaning, counting invalid values as null."""
    cleaned_df = _count_raw_values(
        raw_df, _get_applicable_rules(raw_df, rules), group_cols
    ).selectExpr(
        "*", "field_name AS feature_name", "if(kind = 'valid', number, NULL) AS value"
    )
    return aggregate(
        cleaned_df, [*group_cols, "feature_name", "value"], row_count="sum(size)"
    )


def profile_fields(
    raw_df: DataFrame, rules: Sequence[FieldRule] = APPLICATION_RULES
) -> DataFrame:
    """Count the values in each `CELL_KINDS` category for every field present in the table."""
    rules = _get_applicable_rules(raw_df, rules)
    counts_by_field = {rule.name: dict.fromkeys(CELL_KINDS, 0) for rule in rules}
    for name, kind, count in aggregate(
        _count_raw_values(raw_df, rules), ["field_name", "kind"], size="sum(size)"
    ).collect():
        counts_by_field[name][kind] = count
    schema = "field_name string, row_count bigint, " + ", ".join(
        f"{kind}_count bigint" for kind in CELL_KINDS
    )
    return create_small_table(
        raw_df.sparkSession,
        [
            (name, sum(counts.values()), *counts.values())
            for name, counts in counts_by_field.items()
        ],
        schema,
    )


def validation_report(
    raw_df: DataFrame,
    profile_df: DataFrame,
    required_cols: Sequence[str] = REQUIRED_COLUMNS,
) -> dict:
    """Report a raw table's shape, column types and missing columns, along with its `profile_fields` output."""
    fields = [row.asDict() for row in profile_df.collect()]
    return {
        "shape": [
            fields[0]["row_count"] if fields else raw_df.count(),
            len(raw_df.columns),
        ],
        "column_types": dict(raw_df.dtypes),
        "missing_columns": absent(raw_df, required_cols),
        "missing_values": sum(field["blank_count"] for field in fields),
        "fields": fields,
    }


def find_invalid_codes(
    raw_df: DataFrame, rules: Sequence[FieldRule] = APPLICATION_RULES
) -> DataFrame:
    """Return the invalid numeric values of each coded field, with their row counts."""
    counts_df = _count_raw_values(
        raw_df, [rule for rule in _get_applicable_rules(raw_df, rules) if rule.whole]
    )
    invalid_df = counts_df.filter(
        "number IS NOT NULL AND kind != 'valid'"
    ).withColumnRenamed("number", "invalid_value")
    return aggregate(invalid_df, ["field_name", "invalid_value"], row_count="sum(size)")


def build_violation_count_exprs(rules: Sequence[FieldRule]) -> dict[str, str]:
    """Build SQL expressions that count each type of rule violation in a row of parsed numbers."""
    violations = {rule: f"NOT {is_allowed(rule, quoted(rule.name))}" for rule in rules}
    return {
        "missing_cells": count_true(f"{quoted(rule.name)} IS NULL" for rule in rules),
        "invalid_code_cells": count_true(
            cond for rule, cond in violations.items() if rule.whole
        ),
        "out_of_range_cells": count_true(
            cond for rule, cond in violations.items() if not rule.whole
        ),
    }


def count_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the nulls in each column, ranked by descending null count and then by column name."""
    counts_expr = array_of(
        f"struct(count({quoted(name)}) AS filled, {literal(name)} AS name)"
        for name in columns
    )
    counts_df = aggregate(
        df, [], row_count="count(*)", fields=f"sort_array({counts_expr})"
    )
    return counts_df.selectExpr(
        "row_count", "posexplode(fields) AS (position, field)"
    ).selectExpr(
        "position + 1 AS rank_no",
        "field.name AS field_name",
        "row_count - field.filled AS missing_count",
        "try_divide(100D * (row_count - field.filled), row_count) AS missing_pct",
    )


def summarise_quality_by_group(
    valid_df: DataFrame, group_col: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Summarise row count, missing values, duplicates and label balance per value of `group_col`."""
    features = get_existing_columns(valid_df, features)
    distinct_df = aggregate(
        valid_df, [group_col, *features, LABEL_COL], copies="count(*)"
    )
    return aggregate(
        distinct_df,
        [group_col],
        row_count="sum(copies)",
        missing_cells=f"sum(copies * {count_true(f'{name} IS NULL' for name in features)})",
        unlabelled_rows=f"sum(if({LABEL_COL} IS NULL, copies, 0))",
        duplicate_rows="sum(copies - 1)",
        bad_share=f"sum(copies * {LABEL_COL}) / sum(if({LABEL_COL} IS NULL, NULL, copies))",
    )


def summarise_completeness(df: DataFrame) -> dict:
    """Summarise the shape, nulls and label balance of a cleaned table, excluding the ID column."""
    columns = [name for name in df.columns if name != ID_COL]
    row_count, non_null_counts, n_bad, n_good = aggregate(
        df,
        [],
        rows="count(*)",
        filled=array_of(f"count({quoted(name)})" for name in columns),
        bad=f"count_if({LABEL_COL} = 1)",
        good=f"count_if({LABEL_COL} = 0)",
    ).first()
    return {
        "shape": [row_count, len(columns)],
        "missing_values": row_count * len(columns) - sum(non_null_counts),
        "missing_pct": {
            name: round(100 * (row_count - n) / max(row_count, 1), 2)
            for name, n in zip(columns, non_null_counts)
        },
        "label_shares": (
            {"0": n_good / (n_good + n_bad), "1": n_bad / (n_good + n_bad)}
            if n_good + n_bad
            else {}
        ),
        "labels_are_binary": n_good + n_bad == row_count,
    }


def summarise_table(df: DataFrame, likely_distinct: bool = False) -> dict:
    """Combine the results of `summarise_completeness` and `count_duplicates`, ignoring the ID column."""
    summary, duplicate_count = run_concurrently(
        df.sparkSession,
        lambda: summarise_completeness(df),
        lambda: count_duplicates(
            df, [name for name in df.columns if name != ID_COL], likely_distinct
        ),
    )
    return summary | {"duplicates": duplicate_count}
