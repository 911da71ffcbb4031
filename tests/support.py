"""Helpers for building small test inputs and comparing tables."""

import json
import os
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanloom.fields import FEATURE_RULES
from loanloom.models.data import FitRows
from loanloom.plans import sql
from loanloom.sources.tables import COLUMN_TYPES, get_table_schema

NOON = datetime(2025, 1, 6, 12)


def get_sample_dir(scale: str) -> str:
    """Return the sample dataset directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample data sets sf0.001 and sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_application(application_id: int, **fields) -> dict:
    """Build a raw application record. Features not set in `fields` default to their minimum valid value."""
    defaults = {rule.name: str(rule.low) for rule in FEATURE_RULES}
    timestamps = {"submitted_at": NOON, "arrived_at": NOON}
    return {
        "application_id": application_id,
        "branch_id": 1,
        **timestamps,
        **defaults,
        "kredit": "1",
        **fields,
    }


def add_rows(
    data_dir: Path, table_name: str, rows: Iterable[Mapping] | pa.Table
) -> str:
    """Append rows to a table as a new Parquet part file and return the data directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            list(rows),
            to_arrow_schema(StructType.fromDDL(get_table_schema(table_name))),
        )
    pq.write_table(
        rows, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )
    return str(data_dir)


def read_sample_table(table_name: str, scale: str = "sf0.001") -> pa.Table:
    """Read a table from a sample dataset."""
    return pq.read_table(f"{get_sample_dir(scale)}/{table_name}.parquet")


def read_json(path: Path):
    """Read a JSON file written by a job."""
    return json.loads(path.read_text(encoding="utf-8"))


def read_csv_folder(csv_dir: Path) -> pd.DataFrame:
    """Read and concatenate a job's CSV part files in filename order."""
    return pd.concat(
        map(pd.read_csv, sorted(csv_dir.glob("part-*.csv"))), ignore_index=True
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def run_reference_sql(job_name: str, data_dir: str) -> pa.Table:
    """Run a job's SQL query in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table_name in COLUMN_TYPES:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(sql.get_query(job_name)).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, non-nested types and rows match, ignoring row order and small float differences."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    flat_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    assert [(field.name, field.type) for field in flat_fields] == [
        (f.name, expected.schema.field(f.name).type) for f in flat_fields
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            flat_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null().to_pylist()
                == expected[name].is_null().to_pylist()
            ), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-8,
                1e-11,
                err_msg=name,
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def roc_auc(labels, scores) -> float:
    """Compute exact ROC AUC over all pairs of positive (bad) and negative (good) cases."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def average_precision(labels, scores) -> float:
    """Compute average precision, using each positive (bad) case's score as a threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean(
            [labels[scores >= threshold].mean() for threshold in scores[labels == 1]]
        )
    )


def track_binned_rows(spark, monkeypatch):
    """Patch `FitRows.binned` and return an accumulator that counts the rows binned for tree training."""
    row_counter = spark.sparkContext.accumulator(0)
    original_binned = FitRows.binned
    monkeypatch.setattr(
        FitRows,
        "binned",
        lambda self, block: row_counter.add(len(block.ids))
        or original_binned(self, block),
    )
    return row_counter
