"""Inject reproducible synthetic drift to test model robustness before real drift occurs."""

import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanloom.fields import CATEGORICAL_FEATURES, FEATURES, ID_COL, SEED
from loanloom.functions.randomness import random_index, uniform
from loanloom.functions.sql import array_of, literal, quoted
from loanloom.operators.columns import (
    get_existing_columns,
    value_counts,
    with_expressions,
)
from loanloom.operators.scaling import Moments
from loanloom.runtime import collect_bounded

# Default strengths: shift in standard deviations, variance multiplier, fraction to null, fraction to swap.
MEAN_SHIFT = 0.2
VARIANCE_FACTOR = 1.5
NULL_RATE = 0.1
SWAP_FRACTION = 0.15

MAX_CODE_VALUES = 10_000


def shift_means(
    df: DataFrame, moments: Mapping[str, Moments], factor: float = MEAN_SHIFT
) -> DataFrame:
    """Shift each column in `moments` up by `factor` sample standard deviations."""
    return with_expressions(
        df,
        {
            name: f"{quoted(name)} + {literal(factor * stats.sample_deviation)}"
            for name, stats in moments.items()
        },
    )


def scale_variances(
    df: DataFrame, moments: Mapping[str, Moments], factor: float = VARIANCE_FACTOR
) -> DataFrame:
    """Multiply the variance of each column in `moments` by `factor`, preserving its mean."""
    if factor == 1:
        return df
    scale = literal(math.sqrt(factor))
    means = {name: literal(stats.mean) for name, stats in moments.items()}
    return with_expressions(
        df,
        {
            name: f"{mean} + ({quoted(name)} - {mean}) * {scale}"
            for name, mean in means.items()
        },
    )


def inject_nulls(
    df: DataFrame,
    rate: float = NULL_RATE,
    columns: Sequence[str] = FEATURES,
    seed: int = SEED,
    key: str = ID_COL,
) -> DataFrame:
    """Randomly set values to null, at a per-column rate between 0.5 and 1.5 times `rate`."""
    column_exprs = {}
    for name in get_existing_columns(df, columns):
        column_rate = rate * random.Random(f"{seed} {name}").uniform(0.5, 1.5)
        null_condition = (
            f"{uniform(seed, f'blank {name}', quoted(key))} < {literal(column_rate)}"
        )
        column_exprs[name] = f"if({null_condition}, NULL, {quoted(name)})"
    return with_expressions(df, column_exprs)


def swap_codes(
    df: DataFrame,
    share: float = SWAP_FRACTION,
    columns: Sequence[str] = CATEGORICAL_FEATURES,
    seed: int = SEED,
    key: str = ID_COL,
) -> DataFrame:
    """Replace a random `share` of each column's values with a different category observed in that column."""
    categories_by_column = {name: [] for name in get_existing_columns(df, columns)}
    for name, value, _ in sorted(
        collect_bounded(
            value_counts(df, list(categories_by_column)), MAX_CODE_VALUES, "code values"
        )
    ):
        categories_by_column[name].append(value)
    dtypes = dict(df.dtypes)
    column_exprs = {}
    for name, categories in categories_by_column.items():
        if len(categories) > 1:
            category_array = (
                f"CAST({array_of(map(literal, categories))} AS array<{dtypes[name]}>)"
            )
            # array_position is 1-based and subscripts are 0-based, giving a circular shift of 1 to n - 1 positions.
            offset = random_index(
                seed, f"swap {name} for", quoted(key), len(categories) - 1
            )
            replacement_expr = f"{category_array}[int((array_position({category_array}, {quoted(name)}) + {offset}) % {len(categories)})]"
            swap_condition = (
                f"{uniform(seed, f'swap {name}', quoted(key))} < {literal(share)}"
            )
            column_exprs[name] = (
                f"if({swap_condition}, {replacement_expr}, {quoted(name)})"
            )
    return with_expressions(df, column_exprs)


@dataclass(frozen=True)
class PerturbationStrengths:
    """Perturbation magnitudes for the drift scenarios. `variance_gain` is the relative increase in variance."""

    mean_shift: float = MEAN_SHIFT
    variance_gain: float = VARIANCE_FACTOR - 1
    blank_rate: float = NULL_RATE
    swap_share: float = SWAP_FRACTION


def _apply_combined_perturbations(
    df: DataFrame,
    moments: Mapping[str, Moments],
    by: PerturbationStrengths,
    seed: int,
    key: str,
) -> DataFrame:
    """Apply a mean shift, null injection and category swaps, each at reduced strength."""
    perturbed_df = inject_nulls(
        shift_means(df, moments, by.mean_shift * 3 / 4),
        by.blank_rate / 2,
        seed=seed,
        key=key,
    )
    return swap_codes(perturbed_df, by.swap_share * 2 / 3, seed=seed, key=key)


# Each scenario takes a DataFrame, the moments of its continuous columns, the strengths, a seed and the key column.
SCENARIOS: dict[
    str,
    Callable[
        [DataFrame, Mapping[str, Moments], PerturbationStrengths, int, str], DataFrame
    ],
] = {
    "mean_shift": lambda df, moments, by, seed, key: shift_means(
        df, moments, by.mean_shift
    ),
    "missing_values": lambda df, moments, by, seed, key: inject_nulls(
        df, by.blank_rate, seed=seed, key=key
    ),
    "variance_change": lambda df, moments, by, seed, key: scale_variances(
        df, moments, 1 + by.variance_gain
    ),
    "categorical_shift": lambda df, moments, by, seed, key: swap_codes(
        df, by.swap_share, seed=seed, key=key
    ),
    "combined": _apply_combined_perturbations,
}
