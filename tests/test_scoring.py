"""Tests for scoring outputs and for model explanations against their mathematical definitions."""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from loanloom.fields import ID_COL
from loanloom.models.explain import local_surrogates, tree_contributions
from loanloom.models.stored import LeafModel
from loanloom.plans.decisions import decide_requests, validate_requests
from loanloom.plans.scoring import (
    PREDICTION_COLUMNS,
    explain_local_surrogates,
    explain_tree_scores,
    score_applications,
)
from loanloom.runtime import create_small_table
from loanloom.sources.formats import read_table
from loanloom.sources.tables import COLUMN_TYPES, get_table_schema
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import add_rows, read_json, collect_sorted_rows, read_sample_table

FEATURE_NAMES = ("a", "b", "c", "d", "unused")
LEAVES = [
    (0.5, []),
    (1.0, [("a", 1, True), ("b", 1, False), ("c", 2, True)]),
    (-2.0, [("a", 0, False), ("a", 2, True), ("d", 1, False)]),
    (0.7, [("d", 2, True), ("c", 0, False), ("b", 2, True), ("a", 0, False)]),
    (9.0, [("a", 1, True), ("unknown", 1, True)]),
]


def reference_log_odds(row):
    return sum(
        value
        for value, conditions in LEAVES
        if all(
            name in row and (row[name] <= threshold) == at_most
            for name, threshold, at_most in conditions
        )
    )


def test_tree_contributions_match_shapley_values_with_full_table_background(spark):
    rows = [
        dict(zip(FEATURE_NAMES, values))
        for values in np.random.default_rng(4).integers(0, 4, (25, 5)).tolist()
    ]

    def coalition_value(row, coalition):
        return np.mean(
            [
                reference_log_odds(
                    background_row | {name: row[name] for name in coalition}
                )
                for background_row in rows
            ]
        )

    def shapley_value(row, name):
        coalitions = [
            coalition
            for size in range(5)
            for coalition in combinations(set(FEATURE_NAMES) - {name}, size)
        ]
        return sum(
            (coalition_value(row, [*coalition, name]) - coalition_value(row, coalition))
            / (5 * math.comb(4, len(coalition)))
            for coalition in coalitions
        )

    leaves_df = create_small_table(
        spark,
        [(index, 1, *leaf) for index, leaf in enumerate(LEAVES)],
        get_table_schema("model_leaves"),
    )
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [{ID_COL: row_id} | row for row_id, row in enumerate(rows)]
        )
    )
    actual = [
        row[1:]
        for row in collect_sorted_rows(
            tree_contributions(df, LeafModel.load(leaves_df, FEATURE_NAMES))
        )
    ]
    np.testing.assert_allclose(
        actual,
        [
            [
                coalition_value(row, []),
                *(shapley_value(row, name) for name in FEATURE_NAMES),
            ]
            for row in rows
        ],
        atol=1e-12,
    )


def test_local_surrogate_recovers_linear_model_effects(spark):
    matrix = np.random.default_rng(6).random((400, 3))
    df = spark.createDataFrame(
        pa.table({ID_COL: range(400), **dict(zip("abc", matrix.T))})
    )
    coefficients = np.array([0.6, -0.3, 0.0])
    explanations_df = local_surrogates(
        df, lambda rows: 0.35 + rows @ coefficients, "abc", variation_count=800
    )
    actual = np.array(
        [row[1:] for row in collect_sorted_rows(explanations_df.select(ID_COL, *"abc"))]
    )
    np.testing.assert_allclose(
        actual, (matrix - matrix.mean(axis=0)) * coefficients, atol=0.03
    )


def test_scoring_writes_input_with_predictions_and_summary(spark, data_dir, tmp_path):
    scores_pdf = (
        score_applications(spark, data_dir, str(tmp_path), "previous_model", 0.9, "csv")
        .toArrow()
        .to_pandas()
    )
    output_df = read_table(spark, str(tmp_path / "predictions.csv"))
    assert output_df.columns == [*COLUMN_TYPES["new_applications"], *PREDICTION_COLUMNS]
    assert (scores_pdf.binary_prediction == (scores_pdf.prob_class_1 >= 0.9)).all()
    summary = read_json(tmp_path / "prediction_summary.json")
    assert (
        summary["total_predictions"]
        == output_df.count()
        == scores_pdf[ID_COL].nunique()
    )
    assert (summary["positive_rate"], summary["max_probability"]) == (
        scores_pdf.prediction.mean(),
        scores_pdf.prob_class_1.max(),
    )
    assert len(summary["missing_fields"]) == 1


@pytest.mark.parametrize("job", [score_applications, decide_requests])
def test_unknown_model_raises_lookup_error(spark, data_dir, job):
    with pytest.raises(LookupError, match="no_such_model"):
        job(spark, data_dir, model_name="no_such_model")


def test_requests_are_stored_typed_or_quarantined_with_raw_payload(spark, tmp_path):
    add_rows(tmp_path, "model_terms", read_sample_table("model_terms"))
    data_dir = add_rows(tmp_path, "score_requests", EDGE_CASE_ROWS["score_requests"])
    validate_requests(spark, data_dir, str(tmp_path / "checked"))
    accepted_df = read_table(spark, str(tmp_path / "checked" / "accepted.parquet"))
    assert collect_sorted_rows(
        accepted_df.select("request_id", "age", "gender", "income")
    ) == [(0, 41, 1, 5000.0), (1, 41, 1, 5000.0)]

    decide_requests(spark, data_dir, str(tmp_path / "decided"))
    decisions_df = read_table(spark, str(tmp_path / "decided" / "decisions.parquet"))
    assert (
        collect_sorted_rows(
            decisions_df.selectExpr("model_name", "decided_at IS NOT NULL")
        )
        == [("api_model", True)] * 2
    )
    quarantine_df = read_table(spark, str(tmp_path / "decided" / "quarantine.parquet"))
    rejected = {(row.request_id, row.item_no): row for row in quarantine_df.collect()}
    assert rejected[2, 1].reasons == "age,gender,income,loan_term,debt_to_income_ratio"
    assert (
        rejected[1, 3].rejected_json,
        rejected[11, 0].rejected_json,
        rejected[11, 0].reasons,
    ) == (
        "7",
        '"text"',
        "body",
    )
