"""Cleaning of raw loan applications at three levels of strictness.

`clean_values` casts and validates fields without dropping rows. `deduplicate_and_parse` followed by
`impute_and_filter_labelled` is the lenient mode, which keeps out-of-range values. `clean_and_group_applicants`
and `clean_strictly` also remove outliers and conflicting records. Rules for missing columns are skipped.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from loanloom.fields import (
    ID_COL,
    LABEL_COL,
    REQUIRED_COLUMNS,
    STANDARD_FIELDS,
    Fields,
    FieldRule,
)
from loanloom.functions.parsing import (
    finite_or_null,
    number,
    trim_whitespace,
    valid_or_null,
    parse_valid_value,
)
from loanloom.functions.sql import force_codegen_split, literal, quoted
from loanloom.operators.columns import absent, get_existing_columns, with_expressions
from loanloom.operators.duplicates import (
    group_applicants,
    deduplicate_keep_first,
    get_non_conflicting_rows,
)
from loanloom.operators.imputation import Imputer
from loanloom.operators.quantiles import quantiles
from loanloom.operators.steps import Step

IQR_MULTIPLIER = 1.5


def trim_text(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim whitespace from string columns and replace nulls with empty strings."""
    string_cols = [name for name in columns if (name, "string") in df.dtypes]
    return with_expressions(
        df,
        {
            name: force_codegen_split(f"coalesce({trim_whitespace(quoted(name))}, '')")
            for name in string_cols
        },
    )


def parse_numbers(
    df: DataFrame, columns: Iterable[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Cast string or numeric columns to doubles, replacing unparseable and non-finite values with null."""
    dtypes = dict(df.dtypes)
    expressions = {
        name: (
            force_codegen_split(number(quoted(name)))
            if dtypes[name] == "string"
            else finite_or_null(quoted(name))
        )
        for name in get_existing_columns(df, columns)
    }
    return with_expressions(df, expressions)


def clean_values(
    df: DataFrame,
    rules: Sequence[FieldRule] | None = None,
    fields: Fields = STANDARD_FIELDS,
) -> DataFrame:
    """Cast each string or numeric field, set invalid values to null, and convert the raw label to `target_bad`.

    `rules` defaults to `fields.rules`.
    """
    dtypes, rules = dict(df.dtypes), fields.rules if rules is None else rules

    def build_clean_expr(rule: FieldRule) -> str:
        if dtypes[rule.name] == "string":
            return parse_valid_value(rule, quoted(rule.name))
        return valid_or_null(rule, finite_or_null(quoted(rule.name)))

    expressions = {
        rule.name: build_clean_expr(rule) for rule in rules if rule.name in dtypes
    }
    if fields.label in dtypes:
        expressions[LABEL_COL] = (
            f"int({build_clean_expr(fields.label_rule)} = {int(fields.bad_value)})"
        )
    return with_expressions(df, expressions).drop(*{fields.label} - {LABEL_COL})


def derive_label(df: DataFrame, fields: Fields = STANDARD_FIELDS) -> DataFrame:
    """Convert the raw label, if present, to `target_bad`, leaving other columns unchanged."""
    return clean_values(df, (), fields)


@dataclass(frozen=True)
class Cleaner(Step):
    """The first pipeline step of a saved model. Casts raw values and adds missing feature columns as nulls."""

    keep_forbidden: bool = False
    fields: Fields = field(default_factory=Fields)

    def transform(self, df: DataFrame) -> DataFrame:
        padded_df = with_expressions(
            df, dict.fromkeys(absent(df, self.fields.features), "double(NULL)")
        )
        if self.keep_forbidden:
            return derive_label(
                parse_numbers(padded_df, self.fields.features), self.fields
            )
        return clean_values(padded_df, fields=self.fields)

    @classmethod
    def _from_state(cls, state: dict) -> "Cleaner":
        return cls(state["keep_forbidden"], Fields(**state.get("fields", {})))


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null label."""
    return df.filter(f"{LABEL_COL} IS NOT NULL")


def assert_binary_label(df: DataFrame) -> DataFrame:
    """Add a lazy check that fails any job reading a label other than 0 or 1, without an extra scan."""
    message = f"concat('{LABEL_COL} must be 0 or 1, not ', coalesce(string({LABEL_COL}), 'null'))"
    return with_expressions(
        df,
        {LABEL_COL: f"if({LABEL_COL} IN (0, 1), {LABEL_COL}, raise_error({message}))"},
    )


def compute_outlier_bounds(
    column: str, q1: float, q3: float, fields: Fields = STANDARD_FIELDS
) -> tuple[float, float]:
    """Return Tukey's fences, with the lower bound clamped to the column's minimum allowed value."""
    margin = IQR_MULTIPLIER * (q3 - q1)
    return (
        max(
            [
                q1 - margin,
                *(float(rule.low) for rule in fields.rules if rule.name == column),
            ]
        ),
        q3 + margin,
    )


def drop_outliers(df: DataFrame, fields: Fields = STANDARD_FIELDS) -> DataFrame:
    """Drop rows whose amount is null or outside the outlier bounds. If no row has an amount, keep all rows."""
    column = fields.amount
    quartiles = quantiles(df, get_existing_columns(df, [column]), (0.25, 0.75))
    if column not in quartiles:
        return df
    low, high = compute_outlier_bounds(column, *quartiles[column], fields)
    return df.filter(
        f"{quoted(column)} >= {literal(low)} AND {quoted(column)} <= {literal(high)}"
    )


def clean_and_group_applicants(
    valid_df: DataFrame, fields: Fields = STANDARD_FIELDS
) -> DataFrame:
    """Drop amount outliers, impute missing values and group duplicate applicants. Scans `valid_df` several times."""
    inliers_df = drop_outliers(valid_df, fields)
    imputed_df = Imputer.fit(inliers_df, fields.continuous, fields.codes).transform(
        inliers_df
    )
    return group_applicants(imputed_df, get_existing_columns(valid_df, fields.features))


def clean_strictly(valid_df: DataFrame, fields: Fields = STANDARD_FIELDS) -> DataFrame:
    """Build imputed training data from validated rows, dropping outliers, duplicates, conflicts and null labels."""
    return get_non_conflicting_rows(
        clean_and_group_applicants(valid_df, fields),
        get_existing_columns(valid_df, fields.features),
    )


def _build_dedup_key(string_cols: Sequence[str]) -> str:
    """Return SQL joining trimmed strings with commas. Values with a comma (never numeric) are hex-encoded to stay unique."""
    parts = (
        f"if(contains({column}, ','), concat(' x', hex({column})), {column})"
        for column in map(quoted, string_cols)
    )
    return f"concat_ws({', '.join([literal(','), *parts])})"


def deduplicate_and_parse(
    raw_df: DataFrame, fields: Fields = STANDARD_FIELDS
) -> DataFrame:
    """Deduplicate on the trimmed features and label, then parse numbers without applying the field rules.

    String columns are compared as one composite key, which shuffles far less data than twenty short strings.
    """
    features = get_existing_columns(raw_df, fields.features)
    trimmed_df = derive_label(trim_text(raw_df, features), fields)
    string_cols = [name for name in features if (name, "string") in trimmed_df.dtypes]
    other_cols = [
        name
        for name in get_existing_columns(trimmed_df, [*features, LABEL_COL])
        if name not in string_cols
    ]
    deduped_df = deduplicate_keep_first(
        with_expressions(trimmed_df, {"_texts": _build_dedup_key(string_cols)}),
        ["_texts", *other_cols],
    )
    split_df = with_expressions(deduped_df, {"_texts": "split(_texts, ',')"})
    unpacked_df = with_expressions(
        split_df, {name: f"_texts[{index}]" for index, name in enumerate(string_cols)}
    )
    return parse_numbers(
        unpacked_df.selectExpr(
            ID_COL,
            *map(quoted, get_existing_columns(unpacked_df, [*features, LABEL_COL])),
        ),
        features,
    )


def impute_and_filter_labelled(parsed_df: DataFrame, imputer: Imputer) -> DataFrame:
    """Impute missing values and, if there is a label column, keep only the labelled rows."""
    imputed_df = imputer.transform(parsed_df)
    return (
        assert_binary_label(filter_labelled(imputed_df))
        if LABEL_COL in imputed_df.columns
        else imputed_df
    )
