"""Tests for reports against hand-computed results on small inputs."""

import math

import pytest

from loanloom.plans import evaluation
from loanloom.plans.monitoring import drift_chi_square_tests
from loanloom.plans.tracking import (
    list_model_versions,
    publish_results,
    rank_exported_runs,
)
from tests.support import add_rows, make_application, collect_sorted_rows

# Five samples as (true label, prediction, score).
PREDICTIONS = [(1, 1, 0.9), (0, 1, 0.8), (1, 1, 0.8), (0, 1, 0.6), (0, 0, 0.1)]


def approx_rows(rows):
    return [pytest.approx(row) for row in rows]


def write_holdout_scores(data_dir, models):
    columns = [
        "evaluation_id",
        "model_name",
        "fold_no",
        "target_bad",
        "prediction",
        "prob_class_1",
    ]
    rows = [
        (1, name, 0, *sample) for name, samples in models.items() for sample in samples
    ]
    ignored_rows = [(1, "plain", 3, 1, 0, 0.5), (1, "plain", 0, 2, 0, 0.5)]
    return add_rows(
        data_dir,
        "holdout_scores",
        [dict(zip(columns, row)) for row in rows + ignored_rows],
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (evaluation.confusion_matrices, [(0, 0, 1), (0, 1, 2), (1, 0, 0), (1, 1, 2)]),
        (
            evaluation.classification_reports,
            [
                ("0", 1, 1 / 3, 1 / 2, 3),
                ("1", 1 / 2, 1, 2 / 3, 2),
                ("macro avg", 3 / 4, 2 / 3, 7 / 12, 5),
                ("weighted avg", 4 / 5, 3 / 5, 17 / 30, 5),
            ],
        ),
        (
            evaluation.precision_recall_curves,
            [
                (1, 0.9, 1, 1, 1 / 2),
                (2, 0.8, 3, 2 / 3, 1),
                (3, 0.6, 4, 1 / 2, 1),
                (4, 0.1, 5, 2 / 5, 1),
            ],
        ),
    ],
)
def test_evaluation_reports_match_hand_computed_values(spark, tmp_path, job, expected):
    report_df = job(spark, write_holdout_scores(tmp_path, {"plain": PREDICTIONS})).drop(
        "evaluation_id", "model_name"
    )
    assert collect_sorted_rows(report_df) == approx_rows(expected)


def test_tuned_model_can_rank_first_but_is_never_selected(spark, tmp_path):
    models = {
        "tied": PREDICTIONS,
        "plain": PREDICTIONS,
        "plain_optimized": [(1, 1, 0.9), (0, 0, 0.1)],
    }
    best_model_df = evaluation.select_best_model(
        spark, write_holdout_scores(tmp_path, models)
    )
    assert collect_sorted_rows(best_model_df) == approx_rows(
        [(1, 3, "plain", 5 / 6, "plain_optimized", 1)]
    )


def test_chi_square_applies_yates_correction_only_for_one_degree_of_freedom(
    spark, tmp_path
):
    codes_by_table = {
        "applications": ("1112" * 5, "1122" * 5),
        "new_applications": ("1222" * 5, "1123" * 5),
    }
    for table_name, (phone_codes, housing_codes) in codes_by_table.items():
        rows = [
            make_application(n, telef=telef, wohn=wohn)
            for n, (telef, wohn) in enumerate(zip(phone_codes, housing_codes))
        ]
        add_rows(tmp_path, table_name, rows)
    corrected = 4 * (5 - 0.5) ** 2 / 10
    uncorrected = 2 * (2.5**2 / 7.5 + 2.5**2 / 2.5)
    assert collect_sorted_rows(
        drift_chi_square_tests(spark, str(tmp_path))
    ) == approx_rows(
        [
            ("telef", 20, 20, 1, corrected, math.erfc(math.sqrt(corrected / 2)), True),
            ("wohn", 20, 20, 2, uncorrected, math.exp(-uncorrected / 2), True),
        ]
    )


def test_model_versions_are_ranked_lexicographically(spark, tmp_path):
    sizes = {
        "v10/model.bin": 1,
        "v10/metrics.csv": 2,
        "v9/model.bin.tmp": 4,
        "stray": 8,
    }
    objects = [
        {"object_key": f"models/a/{key}", "size_bytes": size}
        for key, size in sizes.items()
    ]
    versions_df = list_model_versions(
        spark, add_rows(tmp_path, "store_objects", objects)
    )
    assert collect_sorted_rows(versions_df) == [
        ("a", "v10", 2, 2, 3, True),
        ("a", "v9", 1, 1, 4, False),
    ]


def test_wide_format_run_export_is_ranked_numerically(spark, tmp_path):
    lines = [
        "run_id,metrics.pr_auc,params.model_name",
        "a,0.5,svm",
        "b,,none",
        "c,.75,forest",
    ]
    (tmp_path / "run_export.csv").write_text("\n".join(lines))
    top_runs_df = rank_exported_runs(spark, str(tmp_path), top_count=2)
    assert list(map(tuple, top_runs_df.collect())) == [
        ("c", "forest", 0.75),
        ("a", "svm", 0.5),
    ]
