"""Helpers for quoting identifiers, escaping literals and building Spark SQL expressions."""

import math
from collections.abc import Iterable, Sequence


def quoted(name: str) -> str:
    """Backtick-quote a column name, which may contain dots, special characters or spaces."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | None) -> str:
    """Format `value` as a SQL literal that round-trips exactly."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    return f"({value})"


def array_of(expressions: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(expressions)})"


def literal_at(values: Iterable, index: str) -> str:
    """Look up the zero-based `index` in an array of literal `values`."""
    return f"{array_of(map(literal, values))}[{index}]"


def force_codegen_split(expression: str) -> str:
    """Wrap `expression` so Spark codegen emits it as a separate method, without changing its value.

    Subexpression elimination does this for any expression that occurs twice. Otherwise twenty parsed
    fields share one method that is too large for the JVM to JIT-compile.
    """
    return f"greatest({expression}, {expression})"


def balanced_sum(terms: Sequence[str], empty: str = "0D") -> str:
    """Sum `terms` as a balanced binary tree to limit expression depth."""
    if len(terms) <= 1:
        return f"({terms[0]})" if terms else empty
    middle = len(terms) // 2
    return f"({balanced_sum(terms[:middle])} + {balanced_sum(terms[middle:])})"


def count_true(conditions: Iterable[str]) -> str:
    """Count the conditions that are true for a row, treating null as false."""
    return balanced_sum(
        [f"if({condition}, 1, 0)" for condition in conditions], empty="0"
    )
