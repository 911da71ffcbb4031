"""Tests that array-based ranking of a few large groups produces the same metrics as sorting their rows."""

import pytest

from loanloom.operators import ranking
from loanloom.operators.metrics import compute_classification_metrics


@pytest.mark.parametrize("slice_size", [40, 1_000_000])
def test_few_groups_metrics_match_row_sort_metrics(
    spark, as_if_large, monkeypatch, slice_size
):
    monkeypatch.setattr(ranking, "SCORES_PER_SLICE", slice_size)
    predictions_df = spark.range(0, 6000, 1, 3).selectExpr(
        "array('distinct', 'tied', 'crowded', 'one label', 'no scores', NULL)[id % 6] AS model",
        "int(if(model = 'one label', 1, pmod(hash(id), 3))) AS target_bad",
        "nullif(pmod(hash(id, 1), 3), 2) AS prediction",
        """CASE model WHEN 'tied' THEN pmod(hash(id, 2), 5) / 4 WHEN 'crowded' THEN 0.5 + id * 1e-15
           WHEN 'no scores' THEN double('nan') ELSE hash(id, 2) / 3e9 + 0.3 * target_bad END AS prob_class_1""",
    )
    expected_df, actual_df = (
        compute_classification_metrics(predictions_df, ["model"], few_groups)
        for few_groups in (False, True)
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert {row.model: row[1:] for row in actual_df.collect()} == {
        row.model: pytest.approx(row[1:], abs=1e-13) for row in expected_df.collect()
    }
    assert compute_classification_metrics(
        predictions_df.filter("prediction = 5"), ["model"], few_groups=True
    ).isEmpty()
