"""Test that batch upsert jobs produce the same result regardless of how the input is batched."""

import numpy as np
import pytest

from loanloom.plans.outcomes import merge_outcomes
from loanloom.plans.tracking import latest_run_metrics, publish_results
from tests.support import (
    NOON,
    add_rows,
    make_application,
    assert_same_table,
    collect_sorted_rows,
    read_sample_table,
    run_reference_sql,
)


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (merge_outcomes, ["new_applications", "loan_outcomes"]),
        (latest_run_metrics, ["run_metrics"]),
        (publish_results, ["run_summaries"]),
    ],
)
def test_out_of_order_and_replayed_batches_match_full_load(
    spark, data_dir, tmp_path, job, tables
):
    for table_name in tables:
        table = read_sample_table(table_name)
        for batch_no, row_indices in enumerate(
            np.array_split(np.random.default_rng(0).permutation(len(table)), 2)
        ):
            add_rows(tmp_path / str(batch_no), table_name, table.take(row_indices))
    for batch_no in "101":
        result_df = job(spark, str(tmp_path / batch_no), str(tmp_path / "out"))
    assert_same_table(result_df.toArrow(), run_reference_sql(job.__name__, data_dir))


def test_invalid_and_unmatched_outcomes_are_quarantined(spark, tmp_path):
    add_rows(tmp_path, "new_applications", [make_application(1)])
    outcomes = [
        {"application_id": application_id, "reported_at": NOON, "kredit": label}
        for application_id, label in [(1, "0"), (1, "2"), (9, "1"), (9, "?")]
    ]
    merge_outcomes(
        spark, add_rows(tmp_path, "loan_outcomes", outcomes * 2), str(tmp_path / "out")
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine")).select(
        "application_id", "kredit", "reason"
    )
    assert collect_sorted_rows(quarantine_df) == [
        (1, "2", "unusable_label"),
        (9, "1", "unknown_application"),
        (9, "?", "unusable_label"),
    ]
