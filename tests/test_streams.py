"""Test that streaming results match batch results regardless of input order, batching and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from loanloom.plans import streams
from loanloom.streaming.runner import TriggerConfig, run_stream
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import add_rows, collect_sorted_rows, read_sample_table

STREAMED_TABLES = {
    streams.stream_decide_requests: ["score_requests"],
    streams.stream_score_applications: ["new_applications"],
    streams.stream_validate_daily: ["new_applications"],
    streams.stream_drift_alerts: ["new_applications"],
    streams.stream_outcome_upsert: ["loan_outcomes"],
    streams.stream_live_accuracy: ["new_applications", "loan_outcomes"],
}


def crash_after_second_batch(stream_df, sink, output, pace):
    def write_then_crash(batch_df, batch_no):
        sink(batch_df, batch_no)
        if batch_no == 1:
            raise ConnectionError("lost before the batch was committed")

    run_stream(stream_df, write_then_crash, output, pace)


def test_updated_model_applies_only_to_new_requests(spark, tmp_path):
    terms = read_sample_table("model_terms")
    request = EDGE_CASE_ROWS["score_requests"][0]
    for request_ids, sign in (([1], 1.0), ([1, 2], -1.0)):
        weights = pc.multiply(terms["weight"], sign)
        pq.write_table(
            terms.set_column(terms.column_names.index("weight"), "weight", weights),
            tmp_path / "model_terms.parquet",
        )
        add_rows(
            tmp_path,
            "score_requests",
            [request | {"request_id": request_id} for request_id in request_ids],
        )
        decisions_df = streams.stream_decide_requests(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert collect_sorted_rows(decisions_df.select("request_id", "prediction")) == [
        (1, 1),
        (2, 0),
    ]


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, tmp_path
):
    first_outcome, _, second_outcome, *_ = EDGE_CASE_ROWS["loan_outcomes"]
    data_dir = add_rows(tmp_path, "loan_outcomes", [first_outcome])
    add_rows(tmp_path / "later", "loan_outcomes", [second_outcome])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streams.stream_outcome_upsert,
            spark,
            data_dir,
            pace=TriggerConfig(interval_seconds=1),
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                late_file = tmp_path / "loan_outcomes.parquet" / "late.parquet"
                late_file.hardlink_to(
                    tmp_path / "later" / "loan_outcomes.parquet" / "part-000.parquet"
                )
                time.sleep(1.5)
                query.processAllAvailable()
            finally:
                query.stop()
    assert [row[0] for row in collect_sorted_rows(future.result())] == [1, 2]
