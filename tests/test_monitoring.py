"""Tests for drift verdicts, alerts, drift injection and monitoring job outputs."""

from datetime import date, timedelta

import numpy as np
import pytest

from loanloom.fields import (
    CATEGORICAL_FEATURES,
    CONTINUOUS_FEATURES,
    FEATURES,
    ID_COL,
    LABEL_COL,
)
from loanloom.operators import perturbation
from loanloom.operators.drift import add_drift_verdicts, compare_metrics
from loanloom.plans.monitoring import performance_alerts, weekly_drift_monitor
from loanloom.plans.stress import (
    blank_random_cells,
    drift_scenario_run,
    shift_random_codes,
)
from loanloom.runtime import get_shared_dir, create_small_table
from loanloom.sources.storage import glob_paths
from tests.support import (
    NOON,
    add_rows,
    make_application,
    read_json,
    collect_sorted_rows,
    get_sample_dir,
)


def test_severity_depends_on_fraction_of_drifted_features(spark):
    counts = (0, 1, 4, 5, 10, 11)
    groups_df = create_small_table(spark, [(count,) for count in counts], "subject int")
    rows = [(count, name, True) for count in counts for name in FEATURES[:count]]
    tests_df = create_small_table(
        spark, rows, "subject int, feature_name string, drift_detected boolean"
    )
    severities = [
        row[-1]
        for row in collect_sorted_rows(
            add_drift_verdicts(groups_df, tests_df, ["subject"])
        )
    ]
    assert severities == ["none", "low", "low", "medium", "medium", "high"]
    tested_only_severities = [
        row[-1]
        for row in collect_sorted_rows(
            add_drift_verdicts(groups_df, tests_df, ["subject"], feature_count=None)
        )
    ]
    assert tested_only_severities == ["none", *["high"] * 5]


def test_monitored_metrics_alert_in_both_directions(spark):
    metric_values = {
        "roc_auc": (0.9049, 0.8503),
        "accuracy": (0.5, 0.6),
        "weighted_f1": (0.0, 0.5),
        "average_precision": (0.8, 0.4),
    }
    reference_df, current_df = (
        create_small_table(
            spark,
            [(name, pair[index]) for name, pair in metric_values.items()],
            "metric_name string, metric_value double",
        )
        for index in (0, 1)
    )
    changes_df = compare_metrics(reference_df, current_df).selectExpr(
        "metric_name", "round(change_pct, 3)", "severity", "direction"
    )
    assert collect_sorted_rows(changes_df) == [
        ("accuracy", 20.0, "high", "better"),
        ("average_precision", -50.0, "none", "worse"),
        ("roc_auc", -6.034, "medium", "worse"),
        ("weighted_f1", 0.0, "none", "better"),
    ]


def test_alert_table_contains_only_medium_and_high_severity_changes(
    spark, data_dir, tmp_path
):
    changes_df = performance_alerts(spark, data_dir, str(tmp_path))
    alerts_df = spark.read.parquet(str(tmp_path / "alerts.parquet")).drop("direction")
    assert (
        collect_sorted_rows(alerts_df)
        == collect_sorted_rows(changes_df.where("severity != 'none'"))
        != []
    )


def test_rerunning_a_week_overwrites_only_that_week(spark, tmp_path):
    def append_batch(first_id):
        rows = [
            make_application(
                first_id + week, submitted_at=NOON + timedelta(days=7 * week + 6)
            )
            for week in range(3)
        ]
        return add_rows(tmp_path, "new_applications", rows)

    add_rows(tmp_path, "applications", [make_application(1)])
    weekly_drift_monitor(spark, append_batch(10), str(tmp_path / "out"))
    rerun_df = weekly_drift_monitor(
        spark, append_batch(20), str(tmp_path / "out"), "2025-01-15", "2025-01-13"
    )
    assert collect_sorted_rows(rerun_df.select("week_start", "row_count")) == [
        (date(2025, 1, 13), 2)
    ]
    stored_df = spark.read.parquet(str(tmp_path / "out" / "verdicts.parquet")).select(
        "week_start", "row_count"
    )
    assert [count for _, count in collect_sorted_rows(stored_df)] == [1, 2, 1]
    assert spark.read.parquet(
        str(tmp_path / "out" / "feature_tests.parquet")
    ).count() == 3 * len(CONTINUOUS_FEATURES)


def to_indexed_pandas(df):
    return df.toArrow().to_pandas().set_index(ID_COL).sort_index()


def test_null_injection_rate_varies_by_feature_and_preserves_other_values(
    spark, data_dir, training_frame
):
    masked_pdf = to_indexed_pandas(blank_random_cells(spark, data_dir))
    assert (masked_pdf.fillna(training_frame) == training_frame).all(axis=None)
    null_mask = masked_pdf[list(FEATURES)].isna()
    assert masked_pdf[LABEL_COL].notna().all()
    assert 0.03 < null_mask.mean().min() < 0.08 < 0.12 < null_mask.mean().max() < 0.18
    assert np.abs(null_mask.corr().to_numpy() - np.eye(20)).max() < 0.13


def test_code_swap_uses_other_categories_of_same_feature(
    spark, data_dir, training_frame
):
    swapped_pdf = to_indexed_pandas(shift_random_codes(spark, data_dir))
    change_rates = (swapped_pdf != training_frame).mean()
    assert (change_rates[[*CONTINUOUS_FEATURES, LABEL_COL]] == 0).all()
    assert change_rates[list(CATEGORICAL_FEATURES)].between(0.115, 0.185).all()
    assert all(
        set(swapped_pdf[feature]) == set(training_frame[feature])
        for feature in CATEGORICAL_FEATURES
    )


def test_code_swap_samples_other_categories_uniformly_and_preserves_nulls(spark):
    df = spark.range(9000).selectExpr(
        f"id AS {ID_COL}",
        "int(CASE WHEN id < 3 THEN id WHEN id > 3 THEN 7 END) AS verw",
        "1 AS pers",
    )
    swapped_pdf = to_indexed_pandas(perturbation.swap_codes(df, share=1.0))
    assert np.isnan(swapped_pdf.verw[3])
    assert swapped_pdf.verw[4:].value_counts(normalize=True).to_dict() == pytest.approx(
        dict.fromkeys([0, 1, 2], 1 / 3), abs=0.02
    )
    assert set(swapped_pdf.pers) == {1}
    assert collect_sorted_rows(
        perturbation.swap_codes(df, share=0.0)
    ) == collect_sorted_rows(df)


def test_only_combined_scenario_is_detected_as_drift(spark, tmp_path):
    results = {
        row.scenario: row
        for row in drift_scenario_run(
            spark, get_sample_dir("sf0.01"), str(tmp_path)
        ).collect()
    }
    assert {name: row.drift_detected for name, row in results.items()} == {
        "mean_shift": False,
        "missing_values": False,
        "combined": True,
    }
    for name, row in results.items():
        details = read_json(tmp_path / name / "results.json")
        metric_pairs = [
            (row[f"reference_{metric}"], row[f"current_{metric}"])
            for metric in ("accuracy", "f1", "auc")
        ]
        assert row.reference_auc > 0.7
        assert row.current_auc == pytest.approx(row.reference_auc, abs=0.08)
        assert (
            row.alert_count
            == len(details["alerts"])
            == sum(
                abs(current / reference - 1) > 0.05
                for reference, current in metric_pairs
            )
        )
        assert row.drifted_features == sum(
            test["drift_detected"] for test in details["tests"]
        )
        assert row.critical == (row.severity == "high" or row.alert_count > 0)


def test_zero_strength_scenarios_preserve_values_and_clean_up_intermediate_tables(
    spark, data_dir, tmp_path
):
    paths_before = glob_paths(spark, get_shared_dir(spark), "loanloom/intermediate-*")
    options = {
        "sample_size": 200,
        "strengths": perturbation.PerturbationStrengths(0.0, 0.0, 0.0, 0.0),
    }
    results_df = drift_scenario_run(
        spark, data_dir, str(tmp_path), list(perturbation.SCENARIOS), **options
    )
    assert (results_df.count(), results_df.drop("scenario").distinct().count()) == (
        5,
        1,
    )
    first, *others = (
        read_json(tmp_path / name / "results.json")["tests"]
        for name in perturbation.SCENARIOS
    )
    assert all(tests == [pytest.approx(test) for test in first] for tests in others)
    assert {test["current_count"] for test in first} == {200}
    assert (
        glob_paths(spark, get_shared_dir(spark), "loanloom/intermediate-*")
        == paths_before
    )


def test_failed_scenario_is_reported_without_aborting_others(
    spark, data_dir, training_table, tmp_path, monkeypatch
):
    training_table.write.parquet(str(tmp_path / "reference"))
    monkeypatch.setitem(
        perturbation.SCENARIOS, "broken", lambda df, *_: df.select("no_such_column")
    )
    paths = [str(tmp_path / "absent"), str(tmp_path / "reference")]
    results_df = drift_scenario_run(
        spark, data_dir, str(tmp_path), ["broken", "variance_change"], paths
    )
    assert collect_sorted_rows(results_df.select("scenario", "reference_rows")) == [
        ("variance_change", training_table.count() // 2)
    ]
    assert "no_such_column" in read_json(tmp_path / "broken" / "results.json")["error"]


def test_drift_scenario_run_validates_arguments(spark, data_dir, tmp_path):
    with pytest.raises(ValueError, match="Unknown scenarios"):
        drift_scenario_run(spark, data_dir, scenarios=["earthquake"])
    with pytest.raises(FileNotFoundError):
        drift_scenario_run(spark, data_dir, model_path=str(tmp_path / "absent"))
    with pytest.raises(FileNotFoundError):
        drift_scenario_run(spark, data_dir, reference_paths=[str(tmp_path / "absent")])
    with pytest.raises(ValueError, match=LABEL_COL):
        drift_scenario_run(
            spark, data_dir, reference_paths=[f"{data_dir}/new_applications.parquet"]
        )
