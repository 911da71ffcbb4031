"""Multi-column projections, and unpivoting to long format for per-column statistics."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql import array_of, literal, literal_at, quoted


def get_existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the names in `columns` that exist in the DataFrame."""
    available = set(df.columns)
    return [name for name in columns if name in available]


def absent(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the names in `columns` that are missing from the DataFrame."""
    available = set(df.columns)
    return [name for name in columns if name not in available]


def require_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Return the DataFrame unchanged, or raise `ValueError` listing the missing columns."""
    if missing := absent(df, columns):
        raise ValueError(f"Missing columns: {', '.join(missing)}")
    return df


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns using SQL expressions in a single projection."""
    if not expressions:
        return df
    names = dict.fromkeys([*df.columns, *expressions])
    return df.selectExpr(
        *(
            (
                f"{expressions[name]} AS {quoted(name)}"
                if name in expressions
                else quoted(name)
            )
            for name in names
        )
    )


def aggregate(
    df: DataFrame, group_cols: Sequence[str], **expressions: str
) -> DataFrame:
    """Compute named SQL aggregates grouped by `group_cols`, or globally if it is empty."""
    agg_exprs = [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]
    return df.groupBy(*map(quoted, group_cols)).agg(*agg_exprs)


def align_columns(
    df: DataFrame,
    expected_cols: Sequence[str],
    keep: Sequence[str] = (),
    fill_value: float = 0.0,
) -> DataFrame:
    """Align a DataFrame to a model's input schema: add missing columns, drop extras and reorder."""
    padded_df = with_expressions(
        df, dict.fromkeys(absent(df, expected_cols), literal(fill_value))
    )
    return padded_df.selectExpr(*map(quoted, [*keep, *expected_cols]))


def strip_prefixes(
    df: DataFrame, prefixes: Sequence[str] = ("metrics.", "params.")
) -> DataFrame:
    """Strip prefixes from the column names of a wide-format run export, such as 'metrics.roc_auc'."""
    return df.toDF(
        *(
            next((n.removeprefix(p) for p in prefixes if n.startswith(p)), n)
            for n in df.columns
        )
    )


def cells(
    df: DataFrame, expressions: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and numeric expression, with the `keep` columns, `position` and `value`.

    One narrow aggregation over this long format covers all columns in a single scan.
    """
    array_expr = f"CAST({array_of(f'double({expression})' for expression in expressions)} AS array<double>)"
    return df.selectExpr(
        *map(quoted, keep), f"posexplode({array_expr}) AS (position, value)"
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count each non-null numeric value, returning `group_cols`, `feature_name`, `value` and `row_count`."""
    long_df = cells(df, map(quoted, columns), group_cols).filter("value IS NOT NULL")
    return aggregate(
        long_df, [*group_cols, "position", "value"], row_count="count(*)"
    ).selectExpr(
        *map(quoted, group_cols),
        f"string({literal_at(columns, 'position')}) AS feature_name",
        "value",
        "row_count",
    )
