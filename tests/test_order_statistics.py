"""Tests for exact quantiles, running totals and lookup joins against brute force on uniform and skewed data."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanloom.operators.imputation import compute_modes
from loanloom.operators.partials import FAN_IN, reduce_partitions
from loanloom.operators.quantiles import quantiles
from loanloom.operators.skew import join_lookup, add_row_numbers, add_running_totals
from loanloom.runtime import create_small_table
from tests.support import collect_sorted_rows

QUANTILES = (0, 0.25, 0.5, 0.75, 0.999, 1)


def test_quantiles_are_exact_for_pathological_distributions(spark):
    rng, size = np.random.default_rng(3), 30_001
    columns = {
        "signed": rng.normal(size=size),
        "crowded": 1e9 + rng.random(size) * 1e-3,
        "nested": np.append(1 + rng.random(size - 1) * 1e-12, 1.005),
        "one_hot_value": np.where(
            rng.random(size) < 0.4, 250.0, rng.lognormal(7, 1, size)
        ),
        "every_magnitude": rng.choice([-1, 0, 1], size)
        * 10 ** rng.uniform(-300, 300, size),
    }
    actual = quantiles(
        spark.createDataFrame(pa.table(columns)), list(columns), QUANTILES
    )
    for name, values in columns.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, QUANTILES), rel=1e-15, abs=0
        ), name


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none() | st.integers(-3, 3).map(float) | st.floats(-1e6, 1e6), max_size=12
    )
)
def test_quantiles_ignore_nulls_and_omit_empty_columns(spark, values):
    non_null_values = [value for value in values if value is not None]
    expected = (
        {"x": pytest.approx(np.quantile(non_null_values, QUANTILES), abs=1e-9)}
        if non_null_values
        else {}
    )
    assert (
        quantiles(
            create_small_table(spark, [(value,) for value in values], "x double"),
            ["x"],
            QUANTILES,
        )
        == expected
    )


def test_mode_breaks_ties_by_smallest_value(spark):
    df = create_small_table(
        spark,
        [(3, None), (3, None), (1, None), (1, None), (0, None), (None, None)],
        "a int, b int",
    )
    assert compute_modes(df, ["a", "b"]) == {"a": 1.0}


def make_skewed_df(spark):
    group_expr = (
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 != 0 THEN string(id % 50) END"
    )
    return spark.range(4000).selectExpr(
        f"{group_expr} AS name", "id * 7919 % 4001 AS place", "id % 5 AS amount"
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_running_totals_match_pandas_cumsum(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    result_pdf = (
        add_running_totals(
            make_skewed_df(spark), ["name"], [F.desc("place")], ["amount"]
        )
        .toArrow()
        .to_pandas()
    )
    result_pdf = result_pdf.sort_values("place", ascending=False)
    amounts = result_pdf.groupby("name", dropna=False).amount
    assert len(result_pdf) == 4000
    assert result_pdf.amount_so_far.tolist() == amounts.cumsum().tolist()
    assert result_pdf.amount_total.tolist() == amounts.transform("sum").tolist()


def test_row_numbers_are_consecutive_across_partitions(spark):
    numbered_rows = collect_sorted_rows(
        add_row_numbers(make_skewed_df(spark), [], ["place"], "row_no", "size").select(
            "place", "row_no", "size"
        )
    )
    assert [row[1:] for row in numbered_rows] == [
        (row_number, 4000) for row_number in range(1, 4001)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_matches_unsalted_join(spark):
    skewed_df = make_skewed_df(spark)
    lookup_df = create_small_table(
        spark, [("hot", 1), ("3", 2), ("unused", 3)], "name string, extra int"
    )
    assert collect_sorted_rows(
        join_lookup(skewed_df, lookup_df, ["name"], ["place"])
    ) == collect_sorted_rows(skewed_df.join(lookup_df, "name"))


@pytest.mark.usefixtures("as_if_large")
def test_tree_reduction_merges_partial_aggregates(spark):
    def aggregate_partition(batches):
        return (
            {"sum": np.array([batch["id"].to_numpy().sum(), len(batch)])}
            for batch in batches
        )

    assert reduce_partitions(spark.range(0, 100, 1, FAN_IN + 8), aggregate_partition)[
        "sum"
    ].tolist() == [4950, 100]
    assert reduce_partitions(spark.range(0), aggregate_partition) is None
