"""Means, standard deviations and feature standardisation."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from loanloom.functions.sql import literal, literal_at, quoted
from loanloom.operators.columns import (
    aggregate,
    cells,
    get_existing_columns,
    with_expressions,
)
from loanloom.operators.steps import Step


class Moments(NamedTuple):
    """The count, mean and population variance of a column's non-null values."""

    size: int
    mean: float
    variance: float

    @property
    def sample_deviation(self) -> float:
        """The sample standard deviation (divisor n - 1), or 0 for a single value."""
        return math.sqrt(self.variance * self.size / max(self.size - 1, 1))


def compute_grouped_moments(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `size`, `mean` and `variance` per group and `feature_name`. Results are exact for constant columns."""
    is_constant = "min(value) = max(value)"
    moments_df = aggregate(
        cells(df, map(quoted, columns), group_cols).filter("value IS NOT NULL"),
        [*group_cols, "position"],
        size="count(*)",
        mean=f"if({is_constant}, min(value), avg(value))",
        variance=f"if({is_constant}, 0D, var_pop(value))",
    )
    return moments_df.selectExpr(
        *group_cols,
        f"string({literal_at(columns, 'position')}) AS feature_name",
        *Moments._fields,
    )


def compute_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of each column that has non-null values."""
    moments = {
        name: Moments(*values)
        for name, *values in compute_grouped_moments(df, columns).collect()
    }
    return {name: moments[name] for name in columns if name in moments}


@dataclass(frozen=True)
class Scaler(Step):
    """Z-score scaler using the mean and population standard deviation. Constant columns are only centred."""

    means: dict[str, float | None]
    deviations: dict[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Fit on non-null values. A column that has none is later transformed to null."""
        defaults = dict.fromkeys(get_existing_columns(df, columns))
        moments = compute_moments(df, list(defaults))
        return cls(
            defaults | {name: m.mean for name, m in moments.items()},
            defaults | {name: math.sqrt(m.variance) for name, m in moments.items()},
        )

    def transform(self, df: DataFrame) -> DataFrame:
        scaling_exprs = {
            name: f"({quoted(name)} - {literal(self.means[name])}) / {literal(self.deviations[name] or 1.0)}"
            for name in get_existing_columns(df, self.means)
        }
        return with_expressions(df, scaling_exprs)
