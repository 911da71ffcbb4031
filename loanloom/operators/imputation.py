"""Impute missing values with medians and modes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanloom.fields import CATEGORICAL_FEATURES, CONTINUOUS_FEATURES, FEATURES
from loanloom.functions.sql import count_true, literal, quoted
from loanloom.operators.columns import (
    aggregate,
    get_existing_columns,
    value_counts,
    with_expressions,
)
from loanloom.operators.quantiles import compute_medians
from loanloom.operators.steps import Step
from loanloom.runtime import run_concurrently


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return each column's mode, breaking ties by smallest value. Columns with no values are omitted."""
    if not columns:
        return {}
    mode_expr = "min(named_struct('rarity', -row_count, 'value', value)).value"
    return dict(
        aggregate(
            value_counts(df, columns), ["feature_name"], value=mode_expr
        ).collect()
    )


@dataclass(frozen=True)
class Imputer(Step):
    """Replace nulls with a fitted fill value for each column."""

    fill_values: dict[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        by_median: Sequence[str] = CONTINUOUS_FEATURES,
        by_mode: Sequence[str] = CATEGORICAL_FEATURES,
    ) -> "Imputer":
        """Compute exact medians and modes. Missing and all-null columns get no fill value."""
        medians, modes = run_concurrently(
            df.sparkSession,
            lambda: compute_medians(df, get_existing_columns(df, by_median)),
            lambda: compute_modes(df, get_existing_columns(df, by_mode)),
        )
        return cls(dict(sorted((medians | modes).items())))

    def transform(self, df: DataFrame, count_column: str | None = None) -> DataFrame:
        """Fill nulls, optionally recording the number of imputed values per row in `count_column`."""
        column_exprs = {}
        for name in get_existing_columns(df, self.fill_values):
            value = self.fill_values[name]
            # Use an integer literal where possible to preserve both integer and double column types.
            fill_value = (
                int(value) if value == int(value) and abs(value) < 2**31 else value
            )
            column_exprs[name] = f"coalesce({quoted(name)}, {literal(fill_value)})"
        if count_column:
            column_exprs[count_column] = count_true(
                f"{quoted(name)} IS NULL" for name in column_exprs
            )
        return with_expressions(df, column_exprs)


def impute_with_batch_medians(
    valid_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Impute all `features`, including categorical ones, with medians computed from the same batch."""
    return Imputer.fit(valid_df, by_median=features, by_mode=()).transform(valid_df)
