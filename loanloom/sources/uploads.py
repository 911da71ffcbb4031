"""Ingest applicant CSV files uploaded by branches, where the column layout can vary per file."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loanloom.fields import NOISE_COL, REQUIRED_COLUMNS
from loanloom.functions.sql import array_of, literal
from loanloom.operators.columns import aggregate
from loanloom.operators.skew import join_lookup
from loanloom.runtime import (
    cached,
    run_concurrently,
    materialize,
    short_lived_copies,
    create_small_table,
)
from loanloom.sources.formats import write_table
from loanloom.sources.merged import list_committed_partitions
from loanloom.sources.storage import exists

# Match one CSV field. Quoting can only begin at the start of a field, and embedded quotes are escaped
# by doubling. Possessive quantifiers match fields of any length without backtracking.
_QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'
_FILE_ID = "xxhash64(_metadata.file_path) AS file_id"
_REQUIRED_COLUMNS_ARRAY = array_of(map(literal, REQUIRED_COLUMNS))

RAW_SCHEMA = "file_id bigint, line_no int, " + ", ".join(
    f"{name} string" for name in REQUIRED_COLUMNS
)
QUARANTINE_SCHEMA = "file_id bigint, line_no int, reason string, line string"


def _split_fields(line_expr: str) -> str:
    """Build a SQL expression that splits a line into unquoted fields, or yields null on an unclosed quote."""
    raw_fields = (
        rf"regexp_extract_all(concat({line_expr}, ','), r'\G({_FIELD_PATTERN}),', 1)"
    )
    quoted_pattern = rf"""r'(?s)\A"({_QUOTED_CONTENT_PATTERN})"(.*)'"""
    unescaped = f"""replace(regexp_extract(field, {quoted_pattern}, 1), '""', '"')"""
    unquoted = f"""if(startswith(field, '"'), concat({unescaped}, regexp_extract(field, {quoted_pattern}, 2)), field)"""
    return (
        f"""CASE WHEN NOT contains({line_expr}, '"') THEN split({line_expr}, ',')"""
        rf" WHEN {line_expr} RLIKE r'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z'"
        f" THEN transform({raw_fields}, field -> {unquoted}) END"
    )


def _parse_header(line_expr: str) -> str:
    """Build a SQL expression for a header's column names. An unclosed quote extends to the end of the line."""
    with_closing_quote = f"""concat({line_expr}, '"')"""
    return f"coalesce({_split_fields(line_expr)}, {_split_fields(with_closing_quote)})"


def _split_headers_and_lines(files: DataFrame) -> DataFrame:
    text_without_bom = r"if(startswith(csv_text, '\ufeff'), substr(csv_text, 2), coalesce(csv_text, ''))"
    lines = files.selectExpr(
        "file_id", rf"array_remove(split({text_without_bom}, r'\r?\n'), '') AS lines"
    )
    return lines.selectExpr(
        "file_id",
        f"if(size(lines) = 0, array(), {_parse_header('lines[0]')}) AS header",
        "slice(lines, 2, size(lines)) AS data_lines",
    )


def validate_headers(files: DataFrame) -> DataFrame:
    """Report the missing required columns and the unknown columns in each file's header."""
    missing = f"array_except({_REQUIRED_COLUMNS_ARRAY}, header)"
    unknown = (
        f"array_except(header, array_append({_REQUIRED_COLUMNS_ARRAY}, '{NOISE_COL}'))"
    )
    return _split_headers_and_lines(files).selectExpr(
        "file_id",
        "size(header) AS column_count",
        "bigint(size(data_lines)) AS data_lines",
        f"array_join(sort_array({missing}), ',') AS missing_columns",
        f"array_join(sort_array({unknown}), ',') AS unknown_columns",
        f"size({missing}) = 0 AS is_complete",
    )


def _with_column_positions(df: DataFrame) -> DataFrame:
    """Replace `header` with its column count (`width`) and the `positions` of the required columns."""
    positions = f"transform({_REQUIRED_COLUMNS_ARRAY}, name -> int(array_position(header, name)) - 1) AS positions"
    return df.selectExpr("*", "size(header) AS width", positions).drop("header")


def upload_lines(files: DataFrame) -> DataFrame:
    """Explode `csv_text` into one row per data `line`, with its `line_no` and its file's column layout."""
    lines = _with_column_positions(_split_headers_and_lines(files)).selectExpr(
        "*", "posexplode(data_lines) AS (line_index, line)"
    )
    return lines.selectExpr(
        "file_id", "width", "positions", "line_index + 1 AS line_no", "line"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the required columns from each data line, resolving them by name against its file's header.

    Malformed lines get a `reason` and keep their raw text in `line`; both are null otherwise.
    """
    column_exprs = [
        rf"nullif(btrim(get(fields, positions[{index}]), ' \t'), '') AS {name}"
        for index, name in enumerate(REQUIRED_COLUMNS)
    ]
    return lines.selectExpr("*", f"{_split_fields('line')} AS fields").selectExpr(
        "file_id",
        "line_no",
        "CASE WHEN fields IS NULL THEN 'unclosed_quote' WHEN size(fields) > width THEN 'too_many_fields' END AS reason",
        "if(fields IS NULL OR size(fields) > width, line, NULL) AS line",
        *column_exprs,
    )


@dataclass(frozen=True)
class CsvFolder:
    """Upload source that reads CSV files recursively from a folder. Each file ID is a hash of the path."""

    spark: SparkSession
    folder: str

    def files(self) -> DataFrame:
        """List each file's `file_id` and `file_name` without reading its contents."""
        return self._read("binaryFile").selectExpr(
            _FILE_ID, "_metadata.file_name AS file_name"
        )

    def lines(self, files: DataFrame) -> DataFrame:
        """Read the given files as in `upload_lines`. Records never span lines, so files can be split across tasks."""
        split_keys = ["file_id", "split_start"]
        line_expr = (
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"
        )
        raw_lines = self._read("text").selectExpr(
            _FILE_ID, "_metadata.file_block_start AS split_start", line_expr
        )
        # Generated IDs are consecutive within an input split. Materialize them so both reads see the same values.
        lines = materialize(
            raw_lines.filter("line != ''").selectExpr(
                "*", "monotonically_increasing_id() AS serial"
            )
        )
        split_stats = aggregate(
            lines,
            split_keys,
            size="count(*)",
            first="min(serial)",
            top="min_by(line, serial)",
        )
        window = "OVER (PARTITION BY file_id ORDER BY split_start)"
        split_offsets = split_stats.join(files, "file_id", "left_semi").selectExpr(
            *split_keys,
            f"sum(size) {window} - size - first AS shift",
            f"first_value(top) {window} AS top",
        )
        layouts = materialize(
            _with_column_positions(
                split_offsets.selectExpr(
                    *split_keys, "shift", f"{_parse_header('top')} AS header"
                )
            )
        )
        numbered_lines = join_lookup(lines, layouts, split_keys, ["serial"]).selectExpr(
            "*", "int(serial + shift) AS line_no"
        )
        return numbered_lines.filter("line_no > 0")

    def _read(self, format_name: str) -> DataFrame:
        if not exists(self.spark, self.folder):
            raise FileNotFoundError(self.folder)
        options = {
            "pathGlobFilter": "*.csv",
            "recursiveFileLookup": True,
            "lineSep": "\n",
        }
        return self.spark.read.load(self.folder, format_name, **options)


@dataclass(frozen=True)
class RawTable:
    """Append-only table of ingested lines, with one numbered partition per load.

    A load is committed by writing its file manifest, which happens last. An interrupted load
    is retried under the same load number, so no file is ever loaded twice.
    """

    spark: SparkSession
    folder: str

    def load(
        self, files: DataFrame, read_lines: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Append files that have not been loaded yet and quarantine their malformed lines."""
        committed_loads = self._finished_loads()
        if committed_loads:
            files = files.join(
                self._read("loaded_files", "file_id bigint"), "file_id", "left_anti"
            )
        partition = f"load_no={max(committed_loads, default=0) + 1}"
        with short_lived_copies(), cached(parse_lines(read_lines(files))) as lines:
            accepted = lines.filter("reason IS NULL").drop("reason", "line")
            rejected = lines.filter("reason IS NOT NULL").select(
                "file_id", "line_no", "reason", "line"
            )
            run_concurrently(
                self.spark,
                lambda: write_table(
                    accepted, f"{self.folder}/raw_applications/{partition}"
                ),
                lambda: write_table(rejected, f"{self.folder}/quarantine/{partition}"),
            )
        write_table(
            files.select("file_id", "file_name"),
            f"{self.folder}/loaded_files/{partition}",
        )

    def rows(self) -> DataFrame:
        """Return the accepted lines from all committed loads."""
        return self._read("raw_applications", RAW_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines from all committed loads."""
        return self._read("quarantine", QUARANTINE_SCHEMA)

    def _finished_loads(self) -> list[int]:
        return list_committed_partitions(
            self.spark, f"{self.folder}/loaded_files", "load_no"
        )

    def _read(self, table: str, schema: str) -> DataFrame:
        paths = [
            f"{self.folder}/{table}/load_no={load_no}"
            for load_no in self._finished_loads()
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_table(self.spark, [], schema)
        )
