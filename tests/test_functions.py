"""Tests for scalar SQL functions against Python reference implementations."""

import math
import random
import re

import numpy as np
import pytest

from loanloom.functions.decisions import recommendation, risk_level
from loanloom.functions.distributions import chi_square_tail, kolmogorov_tail
from loanloom.functions.parsing import format_decimal, number
from loanloom.functions.randomness import uniform
from loanloom.functions.sql import literal, quoted
from loanloom.runtime import create_small_table


def evaluate(spark, expression, schema, rows):
    return [
        value
        for (value,) in create_small_table(spark, rows, schema)
        .selectExpr(expression)
        .collect()
    ]


def test_number_parses_only_finite_decimal_strings(spark):
    def reference_parse(text):
        stripped = text.strip(" \t\r\n")
        is_decimal = re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", stripped
        )
        return (
            float(stripped) if is_decimal and math.isfinite(float(stripped)) else None
        )

    tokens = [*"0123456789..++--eE \t\n\r\x0bdfx_,", "\xa0", "٢", "999", "inf", "NaN"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(20_000)]
    assert evaluate(
        spark, number("text"), "text string", [(text,) for text in texts]
    ) == list(map(reference_parse, texts))


def test_format_decimal_omits_trailing_zeros_and_exponent(spark):
    values = [3.0, 2.5, -1.0, 0.0001, 12345678.0]
    expected = ["3", "2.5", "-1", "0.0001", "12345678"]
    assert (
        evaluate(spark, format_decimal("x"), "x double", [(value,) for value in values])
        == expected
    )


def test_literals_and_identifiers_round_trip_through_sql_parser(spark):
    values = [
        "it's \\ ${spark.app.name}\n貸付",
        -0.1,
        5e-324,
        1.7976931348623157e308,
        math.inf,
        -7,
        None,
    ]
    row = (
        spark.range(1)
        .selectExpr(*(f"{literal(value)} AS {quoted('a.`b`')}" for value in values))
        .first()
    )
    assert list(row) == values
    assert row.__fields__[0] == "a.`b`"


def test_risk_levels_and_recommendations_change_at_exact_thresholds(spark):
    probabilities = [
        (p,)
        for threshold in (0.8, 0.6, 0.4, 0.3, 0.2)
        for p in (threshold, math.nextafter(threshold, 0))
    ]
    levels = ["Bajo", *["Medio-Bajo"] * 2, *["Medio"] * 2, *["Medio-Alto"] * 4, "Alto"]
    assert evaluate(spark, risk_level("p"), "p double", probabilities) == levels
    assert evaluate(
        spark, recommendation("p > 0.5", "p"), "p double", probabilities
    ) == [
        "approve_standard",
        *["approve_after_review"] * 2,
        "approve_with_collateral",
        *["reject_moderate_risk"] * 3,
        *["reject_high_risk"] * 3,
    ]


def test_chi_square_tail_matches_closed_form(spark):
    def reference_tail(statistic, dof):
        x = statistic / 2
        shapes = np.arange(dof % 2 / 2, dof / 2)
        return dof % 2 * math.erfc(math.sqrt(x)) + sum(
            x**a * math.exp(-x) / math.gamma(a + 1) for a in shapes
        )

    cases = [
        (x, dof)
        for x in (0.0, 1e-9, 0.3, 3.841, 7.99, 8.01, 25.0, 60.0, 1e6)
        for dof in range(1, 12)
    ]
    p_values = evaluate(spark, chi_square_tail("x", "k"), "x double, k int", cases)
    assert p_values == pytest.approx(
        [reference_tail(*case) for case in cases], rel=1e-11, abs=1e-300
    )


def test_kolmogorov_tail_matches_series_expansion(spark):
    points = [0.05, 0.2, 0.5, 0.999, 1.0, 1.358, 3.0]
    expected = [
        2
        * math.fsum(
            (-1) ** (k - 1) * math.exp(-2 * k * k * t * t) for k in range(1, 500)
        )
        for t in points
    ]
    assert evaluate(
        spark, kolmogorov_tail("t"), "t double", [(t,) for t in points]
    ) == pytest.approx(expected, rel=1e-12)


def test_random_draws_are_uniform_and_independent_across_streams_and_seeds(spark):
    streams = [uniform(1, "a", "id"), uniform(1, "b", "id"), uniform(2, "a", "id")]
    draws = np.array(spark.range(20_000).selectExpr(*streams, "double(id)").collect())
    assert (
        np.abs(
            np.sort(draws[:, :3], axis=0) - np.linspace(0, 1, len(draws))[:, None]
        ).max()
        < 0.015
    )
    assert np.abs(np.corrcoef(draws.T) - np.eye(4)).max() < 0.03
