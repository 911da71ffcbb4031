"""Tests that splits, folds and samples are exactly sized, random and reproducible."""

from collections import Counter

import numpy as np
import pytest

from loanloom.fields import ID_COL, LABEL_COL
from loanloom.operators.sampling import (
    assign_folds,
    assign_split,
    sample_distinct_keys,
    resample,
    with_synthetic_label,
)
from loanloom.plans.inputs import load_clean_feed, load_labelled_history
from loanloom.plans.sampling import (
    background_sample,
    bootstrap_sample,
    stratified_folds,
    stratified_split,
)
from tests.support import collect_sorted_rows


def loans(spark, good_count, bad_count, partitions=3):
    return spark.range(0, good_count + bad_count, 1, partitions).selectExpr(
        f"id AS {ID_COL}", f"int(id < {bad_count}) AS {LABEL_COL}"
    )


@pytest.mark.parametrize(("good", "bad"), [(0, 0), (1, 0), (3, 3), (9001, 3002)])
def test_split_is_stratified_by_label(spark, good, bad):
    sizes = Counter(
        row[1:] for row in collect_sorted_rows(assign_split(loans(spark, good, bad)))
    )
    assert abs(sizes[0, "test"] - good / 4) < 1
    assert abs(sizes[1, "test"] - bad / 4) < 1
    assert sizes[0, "test"] + sizes[1, "test"] == (good + bad) // 4
    assert sizes[0, "train"] + sizes[1, "train"] == good + bad - (good + bad) // 4


@pytest.mark.parametrize(("good", "bad"), [(2, 1), (9003, 7)])
def test_fold_sizes_per_label_differ_by_at_most_one_row(spark, good, bad):
    sizes = Counter(
        row[1:] for row in collect_sorted_rows(assign_folds(loans(spark, good, bad)))
    )
    for label, count in enumerate([good, bad]):
        fold_sizes = [sizes[label, fold] for fold in range(1, 6)]
        assert sum(fold_sizes) == count
        assert max(fold_sizes) - min(fold_sizes) <= 1


@pytest.mark.parametrize(
    "choose",
    [
        assign_split,
        assign_folds,
        resample,
        lambda df, seed: sample_distinct_keys(df, 50, seed),
    ],
)
def test_sampling_depends_on_seed_but_not_partitioning(spark, choose):
    baseline_rows = collect_sorted_rows(choose(loans(spark, 700, 300), seed=1))
    assert (
        collect_sorted_rows(
            choose(loans(spark, 700, 300, partitions=1).repartition(7), seed=1)
        )
        == baseline_rows
    )
    assert collect_sorted_rows(choose(loans(spark, 700, 300), seed=2)) != baseline_rows


def test_split_is_uncorrelated_with_id(spark):
    ids, _, splits = zip(*collect_sorted_rows(assign_split(loans(spark, 10_000, 0))))
    assert abs(np.corrcoef(ids, np.array(splits) == "test")[0, 1]) < 0.04


def test_bootstrap_covers_about_63_percent_of_rows_and_preserves_labels(spark):
    draws = collect_sorted_rows(resample(loans(spark, 9000, 3000), draw_count=10**6))
    assert [draw_no for draw_no, _, _ in draws] == list(range(1, 12_001))
    assert all(label == (row_id < 3000) for _, row_id, label in draws)
    assert 0.61 < len({row_id for _, row_id, _ in draws}) / 12_000 < 0.66


def test_duplicates_do_not_increase_sampling_probability(spark):
    unique_df = loans(spark, 300, 100)
    duplicated_df = unique_df.selectExpr(
        "*", f"explode(sequence(0, {LABEL_COL} * 20))"
    ).select(ID_COL, LABEL_COL)
    assert collect_sorted_rows(
        sample_distinct_keys(duplicated_df, 40)
    ) == collect_sorted_rows(sample_distinct_keys(unique_df, 40))
    assert [
        row[0]
        for row in collect_sorted_rows(sample_distinct_keys(loans(spark, 2, 1), 40))
    ] == [1, 2, 3]


def test_invalid_test_fraction_and_fold_count_are_rejected(spark):
    with pytest.raises(ValueError, match="test share"):
        assign_split(loans(spark, 1, 1), 1.0)
    with pytest.raises(ValueError, match="two folds"):
        assign_folds(loans(spark, 1, 1), 1)


def test_synthetic_labels_are_generated_only_when_label_column_is_missing(spark):
    labelled_df = loans(spark, 5000, 0)
    assert with_synthetic_label(labelled_df) is labelled_df
    assert np.mean(
        [
            label
            for _, label in with_synthetic_label(labelled_df.drop(LABEL_COL)).collect()
        ]
    ) == pytest.approx(0.3, abs=0.03)


def test_sampling_jobs_return_rows_from_source_data(spark, data_dir):
    labelled_rows = collect_sorted_rows(
        load_labelled_history(spark, data_dir, ["hoehe"])
    )
    for job in (stratified_split, stratified_folds):
        assert collect_sorted_rows(
            job(spark, data_dir).dropna().select(ID_COL, LABEL_COL)
        ) == [(row[0], row[2]) for row in labelled_rows]
    resampled_rows = collect_sorted_rows(
        bootstrap_sample(spark, data_dir).drop("draw_no")
    )
    assert len(resampled_rows) == len(labelled_rows)
    assert set(resampled_rows) < set(labelled_rows)
    background_rows = set(
        collect_sorted_rows(background_sample(spark, data_dir).drop("draw_no"))
    )
    assert len(background_rows) == 100
    assert background_rows < set(collect_sorted_rows(load_clean_feed(spark, data_dir)))
