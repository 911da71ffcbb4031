"""CSV, JSON and Parquet readers and writers, with options that preserve values on a round trip."""

from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from loanloom.runtime import create_small_table
from loanloom.sources.storage import exists

_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
}
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# An explicit line separator stops the CSV reader from normalising line breaks inside quoted values.
_FORMAT_OPTIONS = {
    "csv": {**_CSV_OPTIONS, **_TIMESTAMP_OPTIONS, "lineSep": "\n"},
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
    "parquet": {},
}
_OPTIONS_WITHOUT_SCHEMA = {
    "csv": _CSV_OPTIONS,
    "json": {"primitivesAsString": "true"},
    "parquet": {},
}
FORMATS = tuple(_FORMAT_OPTIONS)


def validate_format(format_name: str) -> str:
    """Return `format_name` if it is supported, otherwise raise a ValueError."""
    if format_name not in FORMATS:
        raise ValueError(
            f"Unknown format {format_name!r}; choose from {', '.join(FORMATS)}"
        )
    return format_name


def infer_format(path: str) -> str | None:
    """Infer the format from the file extension, or return None if it is not recognised."""
    return next(
        (name for name in FORMATS if path.rstrip("/").endswith(f".{name}")), None
    )


def _has_unbalanced_quotes(spark: SparkSession, path: str) -> bool:
    """Return whether any CSV line has an odd number of quotes, which indicates a multiline value."""
    return (
        not spark.read.text(path)
        .where("""(length(value) - length(replace(value, '"'))) % 2 = 1""")
        .isEmpty()
    )


def read_table(
    spark: SparkSession,
    path: str,
    format_name: str | None = None,
    schema: StructType | str | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read a file or directory. By default, infer the format from the extension and fall back to Parquet.

    Types are never inferred: without a schema, CSV and JSON values are read as strings. A CSV file is
    splittable only if no value contains a line break; if `multi_line` is None, an extra scan detects this.
    """
    format_name = validate_format(format_name or infer_format(path) or "parquet")
    if not exists(spark, path):
        raise FileNotFoundError(path)
    reader = spark.read.format(format_name)
    if format_name == "csv":
        reader = reader.option(
            "multiLine",
            _has_unbalanced_quotes(spark, path) if multi_line is None else multi_line,
        )
    if schema is None:
        return reader.options(**_OPTIONS_WITHOUT_SCHEMA[format_name]).load(path)
    return reader.schema(schema).options(**_FORMAT_OPTIONS[format_name]).load(path)


def find_first_existing_path(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return the first path in `paths` that exists."""
    for path in paths:
        if exists(spark, path):
            return path
    raise FileNotFoundError(f"None of these exists: {', '.join(paths)}")


def read_first_existing(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the table at the first path in `paths` that exists."""
    return read_table(spark, find_first_existing_path(spark, paths))


def write_table(
    df: DataFrame, path: str, format_name: str = "parquet", mode: str = "overwrite"
) -> None:
    """Write `df` to a directory. CSV does not distinguish empty strings from nulls."""
    df.write.format(validate_format(format_name)).options(
        **_FORMAT_OPTIONS[format_name]
    ).mode(mode).save(path)


def overwrite_partitions(df: DataFrame, path: str, *partition_columns: str) -> None:
    """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_columns).parquet(path)


def from_records(
    spark: SparkSession, records: Mapping | list | pd.DataFrame | DataFrame
) -> DataFrame:
    """Convert an applicant record, a list of records or a pandas DataFrame to a DataFrame of raw string columns."""
    if isinstance(records, DataFrame):
        return records
    if not isinstance(records, Mapping | list | pd.DataFrame):
        raise TypeError(f"Cannot make a table from {type(records).__name__}")
    pdf = pd.DataFrame(
        [records] if isinstance(records, Mapping) else records, dtype=object
    )
    rows = (
        [None if pd.isna(value) else str(value) for value in row]
        for row in pdf.itertuples(index=False)
    )
    return create_small_table(
        spark, rows, StructType([StructField(str(name), StringType()) for name in pdf])
    )
