"""Tests that approximate statistics stay within their documented error bounds."""

import numpy as np
import pyarrow as pa
import pytest

from loanloom.fields import CONTINUOUS_FEATURES
from loanloom.operators.drift_profile import ReferenceProfile
from loanloom.operators.metrics import estimate_ranking_metrics
from loanloom.operators.sketches import (
    SHARD_COUNT,
    estimate_cardinalities,
    estimate_quantiles,
)
from loanloom.plans.evaluation import approx_ranking_metrics
from loanloom.plans.inputs import load_clean_feed, history
from loanloom.plans.monitoring import approx_daily_ks
from loanloom.sources.tables import load
from tests.support import (
    add_rows,
    average_precision,
    roc_auc,
    collect_sorted_rows,
    read_sample_table,
    run_reference_sql,
)


def ks_distance(sample_a, sample_b):
    points = np.concatenate([sample_a, sample_b])
    ecdfs = [
        np.searchsorted(np.sort(sample), points, side="right") / len(sample)
        for sample in (sample_a, sample_b)
    ]
    return np.abs(ecdfs[0] - ecdfs[1]).max()


def test_quantile_sketches_merge_correctly_across_skewed_shards(spark):
    df = spark.range(0, 400_000, 1, SHARD_COUNT + 22).where("id < 100000 OR id % 3 = 0")
    values = np.append(np.arange(100_000), np.arange(100_002, 400_000, 3))
    probabilities = [0.01, 0.25, 0.5, 0.75, 1.0]
    count, quantiles = estimate_quantiles(df, ["id"], probabilities, rank_error=0.001)[
        "id"
    ]
    assert count == len(values)
    assert values.searchsorted(quantiles) / count == pytest.approx(
        probabilities, abs=0.001
    )


def test_rows_with_nulls_in_different_columns_count_as_distinct(spark):
    df = spark.range(200_000).selectExpr(
        "double(if(id % 2 = 0, id DIV 2, NULL)) AS a",
        "double(if(id % 2 = 1, id DIV 2, NULL)) AS b",
        "double(NULL) AS c",
    )
    actual = {
        name: cardinality
        for name, _, cardinality in estimate_cardinalities(
            df, ["a", "b", "c"], "all"
        ).collect()
    }
    assert actual == pytest.approx(
        {"a": 100_000, "b": 100_000, "c": 0, "all": 200_000}, rel=0.03
    )


def test_ranking_metric_estimates_stay_within_bounds_for_clustered_scores(spark):
    rng = np.random.default_rng(5)
    labels = (rng.random(3000) < 0.3).astype(np.int32)
    base_scores = 1 / (1 + np.exp(-rng.normal(labels)))
    scores = {
        "spread": base_scores,
        "crowded": 0.5001 + base_scores * 1e-6,
        "tied": base_scores.round(1),
    }
    predictions = pa.concat_tables(
        pa.table(
            {
                "model": [name] * 3000,
                "target_bad": labels,
                "prediction": labels,
                "prob_class_1": values,
            }
        )
        for name, values in scores.items()
    )
    estimates = estimate_ranking_metrics(
        spark.createDataFrame(predictions), ["model"]
    ).collect()
    assert sorted(row.model for row in estimates) == sorted(scores)
    for row in estimates:
        assert (row.case_count, row.bad_count) == (3000, labels.sum())
        assert row.roc_auc == pytest.approx(
            roc_auc(labels, scores[row.model]), abs=0.005
        )
        assert row.average_precision == pytest.approx(
            average_precision(labels, scores[row.model]), abs=0.01
        )


def test_estimates_ranking_metrics_for_every_model_with_both_classes(spark, data_dir):
    exact = (
        run_reference_sql("evaluate_models", data_dir)
        .to_pandas()
        .dropna()
        .set_index(["evaluation_id", "model_name"])
    )
    estimates = (
        approx_ranking_metrics(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index(exact.index.names)
    )
    assert sorted(estimates.index) == sorted(exact.index)
    assert (estimates.roc_auc - exact.roc_auc).abs().max() <= 0.005
    assert (estimates.average_precision - exact.average_precision).abs().max() <= 0.01


def test_profile_estimates_ks_distance_for_tied_and_continuous_values(spark):
    rng = np.random.default_rng(7)

    def generate_sample(size, shift):
        values = rng.normal(shift, size=size)
        return {
            "smooth": values,
            "tied": np.where(values < 0.3, 0.0, values.round()),
            "day": np.arange(size) % 2,
        }

    reference = generate_sample(20_000, 0)
    current = generate_sample(4000, 0.4)
    profile = ReferenceProfile.fit(
        spark.createDataFrame(pa.table(reference)), ["smooth", "tied"]
    )
    estimates = profile.ks_estimates(
        spark.createDataFrame(pa.table(current)), ["day"]
    ).collect()
    assert len(estimates) == 4
    for day, feature, count, estimate in estimates:
        assert count == 2000
        assert estimate == pytest.approx(
            ks_distance(reference[feature], current[feature][current["day"] == day]),
            abs=0.002,
        )


def test_daily_ks_is_within_tolerance_and_reproducible_from_saved_profile(
    spark, data_dir, tmp_path
):
    estimates = collect_sorted_rows(
        approx_daily_ks(spark, data_dir, str(tmp_path / "out"))
    )
    reference = history(spark, data_dir, CONTINUOUS_FEATURES).toArrow().to_pandas()
    current = (
        load_clean_feed(spark, data_dir, ["submitted_at", *CONTINUOUS_FEATURES])
        .toArrow()
        .to_pandas()
    )
    assert (
        sum(count for _, _, count, _ in estimates)
        == current.dropna(subset="submitted_at")[list(CONTINUOUS_FEATURES)]
        .count()
        .sum()
    )
    for day, feature, _, estimate in estimates:
        values = current.loc[current.submitted_at.dt.date == day, feature].dropna()
        assert estimate == pytest.approx(
            ks_distance(reference[feature].dropna(), values), abs=0.01
        )

    feed_only_dir = add_rows(
        tmp_path / "data", "new_applications", read_sample_table("new_applications")
    )
    profile_path = str(tmp_path / "out" / "reference_profile.json")
    assert (
        collect_sorted_rows(
            approx_daily_ks(spark, feed_only_dir, profile_path=profile_path)
        )
        == estimates
    )
