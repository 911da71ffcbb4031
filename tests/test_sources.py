"""Test file formats, upserts, uploads and snapshots for data loss, duplicates and failure recovery."""

import json
import random
from datetime import datetime

import pandas as pd
import pytest
from loanloom.operators.columns import aggregate
from loanloom.plans.ingestion import (
    convert_table_formats,
    ingest_application_files,
    ingest_csv_folder,
    snapshot_training_data,
)
from loanloom.runtime import (
    collect_bounded,
    materialize,
    get_shared_dir,
    short_lived_copies,
    create_small_table,
)
from loanloom.sources.formats import (
    FORMATS,
    from_records,
    read_first_existing,
    read_table,
)
from loanloom.sources.merged import MergeOnReadTable, build_range_predicate, upsert_rows
from loanloom.sources.output import Output
from loanloom.sources.storage import exists
from loanloom.sources.uploads import RawTable
from tests.support import NOON, add_rows, collect_sorted_rows


@pytest.mark.parametrize("format_name", FORMATS)
def test_values_round_trip_in_each_format(spark, tmp_path, format_name):
    rng = random.Random(2)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "'",
        "null",
        "é",
        "貸",
        "🙂",
        "\ufeff",
        "a",
    ]
    rows = [
        (
            row_id,
            "".join(rng.choices(tokens, k=rng.randint(0, 5))) or None,
            rng.choice([None, rng.random() * 10 ** rng.randint(-20, 20)]),
            rng.choice([None, datetime(2025, 3, 30, 2, 30, 0, rng.randrange(10**6))]),
        )
        for row_id in range(3000)
    ]
    df = create_small_table(
        spark, rows, "id int, text string, amount double, time timestamp_ntz"
    )
    assert (
        collect_sorted_rows(
            Output.of_job(spark, str(tmp_path), "copy").table("copy", df, format_name)
        )
        == rows
    )


def test_unknown_format_is_rejected_before_writing(spark, data_dir, tmp_path):
    with pytest.raises(ValueError, match="xlsx"):
        convert_table_formats(spark, data_dir, str(tmp_path), formats=["csv", "xlsx"])
    assert not list(tmp_path.iterdir())


def test_reads_first_existing_table(spark, data_dir, tmp_path):
    assert (
        read_first_existing(
            spark, [str(tmp_path / "no"), f"{data_dir}/runs.parquet"]
        ).columns[0]
        == "run_id"
    )
    with pytest.raises(FileNotFoundError):
        read_first_existing(spark, [str(tmp_path / "no")])


def test_from_records_casts_values_to_strings(spark):
    records = [{"hoehe": 1500, "verw": None}, {"hoehe": 2.5}]
    assert collect_sorted_rows(from_records(spark, records)) == [
        ("1500", None),
        ("2.5", None),
    ]
    assert collect_sorted_rows(from_records(spark, records[0])) == [("1500", None)]
    assert from_records(spark, pd.DataFrame(records)).count() == 2
    with pytest.raises(TypeError):
        from_records(spark, "hoehe=1500")


def test_temporary_copy_is_removed_from_shared_dir_on_context_exit(spark):
    with short_lived_copies():
        materialized_df = materialize(spark.range(3))
        path = materialized_df.inputFiles()[0]
        assert get_shared_dir(spark).removeprefix("file:") in path
        assert materialized_df.count() == 3
    assert not exists(spark, path)
    assert materialize(spark.range(3)).count() == 3


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        collect_bounded(spark.range(3), 2, "rows")


def test_replayed_and_uncommitted_batches_are_not_double_counted(spark, tmp_path):
    schema = "key string, n bigint"
    table = MergeOnReadTable(
        spark,
        str(tmp_path),
        schema,
        lambda df: aggregate(df, ["key"], n="sum(n)"),
        snapshot_after=2,
    )
    batch_df = create_small_table(spark, [("a", 1), ("a", 1), ("b", 1)], schema)
    assert collect_sorted_rows(table.read()) == []
    for batch_no in (0, 1, 1, 2, 2, 3):
        table.upsert(batch_df, batch_no)
    assert collect_sorted_rows(table.read()) == [("a", 8), ("b", 4)]
    assert all("snapshot=3" in path for path in table.read().inputFiles())
    assert collect_sorted_rows(table.merge(table.changes_before(3))) == [
        ("a", 6),
        ("b", 3),
    ]

    batch_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(str(tmp_path / "batch=4"))
    assert collect_sorted_rows(table.read()) == [("a", 8), ("b", 4)]
    table.upsert(batch_df)
    assert collect_sorted_rows(table.read()) == [("a", 10), ("b", 5)]


def test_range_predicate_prunes_snapshot_scan_for_small_batch(spark, tmp_path):
    table = MergeOnReadTable(
        spark,
        str(tmp_path),
        "id bigint",
        lambda df: df.distinct(),
        snapshot_after=1,
        sort_by="id",
    )
    table.upsert(spark.range(400_000))
    batch_df = create_small_table(
        spark, [(3,), (None,), *zip(range(399_000, 401_000, 7))], "id bigint"
    )
    pruned_df = table.changes_before(1).where(build_range_predicate(batch_df, "id"))
    assert {3, *range(399_000, 400_000, 7)} <= {row.id for row in pruned_df.collect()}
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 50_000


def test_upsert_replaces_rows_with_matching_keys(spark, tmp_path):
    upsert_rows(
        str(tmp_path),
        create_small_table(spark, [(1, 9.0), (2, 9.0)], "key int, x double"),
        ["key"],
    )
    merged_df = upsert_rows(
        str(tmp_path),
        create_small_table(spark, [(2, None), (3, 1.0)], "key int, x double"),
        ["key"],
    )
    assert collect_sorted_rows(merged_df) == [(1, 9.0), (2, None), (3, 1.0)]


def test_ingestion_is_idempotent_and_quarantines_malformed_lines(spark, tmp_path):
    def add_upload(file_id, csv_text):
        row = {
            "file_id": file_id,
            "file_name": "same.csv",
            "uploaded_at": NOON,
            "csv_text": csv_text,
        }
        return add_rows(tmp_path / "data", "upload_files", [row])

    output_dir = str(tmp_path / "out")
    data_dir = add_upload(1, 'hoehe,kredit\n300,1\n"open\n1,2,3\n400')
    first_load_df = ingest_application_files(spark, data_dir, output_dir)
    # Simulate the orphaned partition left by a load that fails before recording its files.
    first_load_df.write.parquet(f"{output_dir}/raw_applications/load_no=2")
    add_upload(2, "kredit,hoehe\r\n0,500\r\n")
    for _ in range(2):
        loaded_df = ingest_application_files(spark, data_dir, output_dir).select(
            "file_id", "line_no", "hoehe", "kredit"
        )
        assert collect_sorted_rows(loaded_df) == [
            (1, 1, "300", "1"),
            (1, 4, "400", None),
            (2, 1, "500", "0"),
        ]
    assert collect_sorted_rows(RawTable(spark, output_dir).quarantine()) == [
        (1, 2, "unclosed_quote", '"open'),
        (1, 3, "too_many_fields", "1,2,3"),
    ]


def test_ingests_csv_folder_and_raises_if_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest_csv_folder(spark, str(tmp_path / "inbox"))
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.csv").write_text(
        "\ufeffhoehe,verw\n300,1\n", encoding="utf-8"
    )
    (tmp_path / "inbox" / "b.csv").write_text("verw,extra,hoehe\n2,x,400\n")
    (tmp_path / "inbox" / "notes.txt").write_text("hoehe\n999\n")
    assert collect_sorted_rows(
        ingest_csv_folder(spark, str(tmp_path / "inbox")).select("hoehe", "verw")
    ) == [
        ("300", "1"),
        ("400", "2"),
    ]


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_upload_split_across_tasks_has_consecutive_line_numbers(
    spark, tmp_path, small_splits
):
    (tmp_path / "large.csv").write_bytes(
        b"\r\nverw,hoehe\r\n" + b"".join(b"1,%d\r\n\n" % n for n in range(1, 3000))
    )
    loaded_df = ingest_csv_folder(spark, str(tmp_path))
    assert collect_sorted_rows(loaded_df.select("line_no", "hoehe")) == [
        (n, str(n)) for n in range(1, 3000)
    ]
    assert len(loaded_df.inputFiles()) > 3


@pytest.mark.parametrize("note", ["one line", "two\nlines"])
def test_csv_file_is_split_unless_it_has_multiline_values(
    spark, tmp_path, small_splits, note
):
    (tmp_path / "notes.csv").write_text("note\n" + f'"{note}"\n' * 2000)
    df = read_table(spark, str(tmp_path / "notes.csv"))
    assert collect_sorted_rows(df) == [(note,)] * 2000
    assert (df.rdd.getNumPartitions() == 1) == ("\n" in note)
