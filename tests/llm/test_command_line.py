"""Tests for running corpus jobs through the CLI."""

import pyarrow.parquet as pq

from loanloom import cli
from loanloom.llm import jobs


def test_corpus_job_saves_all_result_rows(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda *_: spark)
    assert len(cli.discover_jobs([jobs])) == 10
    assert (
        cli.main(["--save", str(tmp_path / "out"), "secret_report", data_dir], [jobs])
        == 0
    )
    assert (
        pq.read_table(tmp_path / "out").num_rows
        == pq.read_table(f"{data_dir}/documents.parquet").num_rows
    )
