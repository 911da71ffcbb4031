"""Tests for cleaning, training, scoring and monitoring with a lender's custom ranges, fields and label."""

from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest

from loanloom.fields import FEATURES, ID_COL, Fields
from loanloom.operators.steps import load_step
from loanloom.plans import monitoring, scoring, streams, validation
from loanloom.plans.raw_models import train_from_raw
from loanloom.sources.formats import from_records
from loanloom.sources.tables import load
from tests.support import add_rows, collect_sorted_rows

CUSTOM_FIELD_CONFIG = {
    "changes": dict.fromkeys(FEATURES)
    | {"laufzeit": {"high": 84}, "income": {"low": 0}, "verw": {"high": 12}},
    "label": "defaulted",
    "bad_value": 1,
    "amount": "income",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Return a data directory where most 84-month loans default. The standard rules reject that term."""
    rng = np.random.default_rng(1)
    loan_terms = rng.choice([12, 84, 85], 600, p=[0.6, 0.35, 0.05])
    columns = {
        "laufzeit": loan_terms,
        "verw": rng.integers(10, 13, 600),
        "income": rng.integers(-100, 9000, 600),
        "defaulted": (rng.random(600) < np.where(loan_terms == 84, 0.9, 0.1)).astype(
            int
        ),
    }
    table = pa.table(
        {ID_COL: range(600)}
        | {name: values.astype(str) for name, values in columns.items()}
    )
    return add_rows(tmp_path_factory.mktemp("own"), "applications", table)


@pytest.fixture
def with_feed(spark, folder, tmp_path):
    """Copy the history and add one day of synthetic 84-month applications with incomes above the historical range."""
    add_rows(
        tmp_path,
        "applications",
        load(spark, folder, "applications")
        .selectExpr("*", "1L AS branch_id")
        .toArrow(),
    )
    day = datetime(2025, 1, 6)
    common_fields = {
        "branch_id": 1,
        "submitted_at": day,
        "arrived_at": day,
        "laufzeit": "84",
        "verw": "12",
    }
    rows = [
        {
            ID_COL: row_id,
            **common_fields,
            "income": str(9000 + row_id if row_id else -1),
        }
        for row_id in range(50)
    ]
    return add_rows(tmp_path, "new_applications", pa.Table.from_pylist(rows))


def test_saved_model_preserves_custom_rules_and_feature_flags(spark, folder, tmp_path):
    feature_flags = {"products": False, "ratios": False, "bins": False}
    train_from_raw(
        spark,
        folder,
        str(tmp_path),
        feature_switches=feature_flags,
        experiment="own",
        fields=Fields(**CUSTOM_FIELD_CONFIG),
    )
    model = load_step(spark, str(tmp_path / "model.json"))
    short_loan, long_loan = model.transform(
        from_records(spark, [{"laufzeit": 12}, {"laufzeit": 84}])
    ).collect()
    assert short_loan.prob_class_1 < 0.3 and long_loan.prob_class_1 > 0.7
    assert sorted(model.steps[-1].features) == ["income", "laufzeit", "verw"]
    assert (
        load(spark, str(tmp_path / "ledger"), "runs").first().experiment_name == "own"
    )


def test_quality_reports_count_missing_values_using_custom_rules(spark, with_feed):
    raw_df = load(spark, with_feed, "applications")
    fields = Fields(**CUSTOM_FIELD_CONFIG)
    expected_counts = {
        "income": raw_df.filter("income < 0").count(),
        "laufzeit": raw_df.filter("laufzeit = 85").count(),
    }
    missing_df = validation.most_missing_fields(spark, with_feed, fields=fields)
    assert (
        dict(collect_sorted_rows(missing_df.select("field_name", "missing_count")))
        == expected_counts
    )
    assert validation.quality_by_branch(
        spark, with_feed, fields
    ).first().missing_cells == sum(expected_counts.values())


def test_drift_is_detected_in_custom_fields_and_extended_ranges(spark, with_feed):
    fields = Fields(**CUSTOM_FIELD_CONFIG)
    income_result, term_result = sorted(
        monitoring.drift_ks_tests(spark, with_feed, fields=fields).collect()
    )
    assert (
        income_result.ks_statistic,
        income_result.current_count,
        term_result.current_count,
    ) == (1, 49, 50)
    for job in (monitoring.weekly_drift_monitor, monitoring.drift_by_branch):
        verdicts_df = job(spark, with_feed, fields=fields).select(
            "drifted_names", "drift_ratio", "severity"
        )
        assert collect_sorted_rows(verdicts_df) == [("income,laufzeit,verw", 1, "high")]
    estimates_df = monitoring.approx_daily_ks(spark, with_feed, fields=fields)
    assert collect_sorted_rows(
        estimates_df.select("feature_name", "current_count")
    ) == [("income", 49), ("laufzeit", 50)]


def test_streaming_validation_and_drift_alerts_use_custom_fields(spark, with_feed):
    daily_summary = streams.stream_validate_daily(
        spark, with_feed, fields=Fields(**CUSTOM_FIELD_CONFIG)
    ).first()
    assert (
        daily_summary.clean_rows,
        daily_summary.missing_cells,
        daily_summary.invalid_code_cells,
        daily_summary.out_of_range_cells,
    ) == (49, 0, 0, 1)
    alerts_df = streams.stream_drift_alerts(
        spark, with_feed, fields=Fields(**CUSTOM_FIELD_CONFIG)
    ).filter("drift_detected")
    assert collect_sorted_rows(alerts_df.select("feature_name", "current_count")) == [
        ("income", 49),
        ("laufzeit", 50),
        ("verw", 50),
    ]
