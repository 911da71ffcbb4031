"""Batch and streaming readers for the named input tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanloom.fields import FEATURES, ID_COL, NOISE_COL, RAW_LABEL_COL
from loanloom.operators.columns import with_expressions
from loanloom.runtime import materialize
from loanloom.session import JSON_SETTINGS, configure, configure_for_streams
from loanloom.sources.formats import (
    FORMATS,
    find_first_existing_path,
    infer_format,
    read_table,
)
from loanloom.sources.storage import escape_glob, exists

_RAW_FEATURE_TYPES = dict.fromkeys(FEATURES, "string")
_ENTRIES_TYPE = "array<struct<entry_name:string,entry_text:string>>"
_JSON_TABLES = ("score_requests", "run_summaries")

COLUMN_TYPES = {
    "applications": {
        "application_id": "bigint",
        "branch_id": "bigint",
        "submitted_at": "timestamp_ntz",
        **_RAW_FEATURE_TYPES,
        RAW_LABEL_COL: "string",
        NOISE_COL: "string",
    },
    "new_applications": {
        "application_id": "bigint",
        "branch_id": "bigint",
        "submitted_at": "timestamp_ntz",
        "arrived_at": "timestamp_ntz",
        **_RAW_FEATURE_TYPES,
    },
    "loan_outcomes": {
        "application_id": "bigint",
        "reported_at": "timestamp_ntz",
        RAW_LABEL_COL: "string",
    },
    "upload_files": {
        "file_id": "bigint",
        "branch_id": "bigint",
        "file_name": "string",
        "uploaded_at": "timestamp_ntz",
        "csv_text": "string",
    },
    "score_requests": {
        "request_id": "bigint",
        "branch_id": "bigint",
        "received_at": "timestamp_ntz",
        "body_json": "string",
    },
    "holdout_scores": {
        "evaluation_id": "bigint",
        "model_name": "string",
        "fold_no": "int",
        "case_id": "bigint",
        "target_bad": "int",
        "prediction": "int",
        "prob_class_1": "double",
    },
    "runs": {
        "run_id": "string",
        "experiment_name": "string",
        "run_name": "string",
        "run_status": "string",
        "lifecycle_stage": "string",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "params": _ENTRIES_TYPE,
        "run_tags": _ENTRIES_TYPE,
    },
    "run_metrics": {
        "run_id": "string",
        "metric_name": "string",
        "metric_value": "double",
        "step_no": "bigint",
        "logged_at": "timestamp_ntz",
    },
    "run_summaries": {
        "summary_id": "bigint",
        "study_id": "bigint",
        "written_at": "timestamp_ntz",
        "summary_json": "string",
    },
    "store_objects": {
        "object_key": "string",
        "size_bytes": "bigint",
        "modified_at": "timestamp_ntz",
    },
    "model_terms": {
        "term_id": "bigint",
        "model_name": "string",
        "field_name": "string",
        "code_value": "int",
        "weight": "double",
        "fill_value": "double",
    },
    "model_leaves": {
        "leaf_id": "bigint",
        "tree_no": "int",
        "leaf_value": "double",
        "tests": "array<struct<field_name:string,threshold:double,at_most:boolean>>",
    },
}


def get_table_schema(name: str, raw_fields: Sequence[str] = ()) -> str:
    """Return a table's declared schema as DDL, with any undeclared `raw_fields` appended as string columns."""
    extra_types = {
        column: "string" for column in raw_fields if column not in COLUMN_TYPES[name]
    }
    return ", ".join(
        f"{column} {dtype}"
        for column, dtype in (COLUMN_TYPES[name] | extra_types).items()
    )


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve the path that `load` reads a table from."""
    candidates = [f"{data_dir}/{name}.{suffix}" for suffix in reversed(FORMATS)]
    return find_first_existing_path(
        spark, [*candidates, data_dir] if infer_format(data_dir) else candidates
    )


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `name`.parquet, .json or .csv from a data directory.

    For single-input jobs, `data_dir` can also be the path of the table itself. IDs, timestamps and
    measures read as strings are cast to their declared types; applicant fields are left unchanged.
    """
    df = read_table(spark, resolve_table_path(spark, data_dir, name))
    if name in _JSON_TABLES:
        configure(spark, JSON_SETTINGS)
    if name in ("applications", "new_applications"):
        df = _normalise_plain_export(df)
    declared_types = COLUMN_TYPES[name]
    casts = {
        column: f"CAST({column} AS {declared_types[column]})"
        for column, dtype in df.dtypes
        if dtype == "string" and declared_types.get(column, dtype) != dtype
    }
    return with_expressions(df, casts)


def _normalise_plain_export(df: DataFrame) -> DataFrame:
    """Rename a plain applicant export's age column `alter` and, if IDs are missing, generate them in file order."""
    if "lebensalter" not in df.columns:
        df = df.withColumnRenamed("alter", "lebensalter")
    if ID_COL in df.columns:
        return df
    # Generated IDs depend on the input partitioning, so materialize them to keep them stable across reads.
    return materialize(df.selectExpr(f"monotonically_increasing_id() AS {ID_COL}", "*"))


def load_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    raw_fields: Sequence[str] = (),
) -> DataFrame:
    """Stream the declared columns and `raw_fields` from `name`.parquet, either a single file or a growing directory."""
    if not exists(spark, f"{data_dir}/{name}.parquet"):
        raise FileNotFoundError(f"{data_dir}/{name}.parquet")
    if name in _JSON_TABLES:
        configure(spark, JSON_SETTINGS)
    reader = configure_for_streams(spark).readStream.schema(
        get_table_schema(name, raw_fields)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source only accepts a single file if its path is a glob pattern.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")
