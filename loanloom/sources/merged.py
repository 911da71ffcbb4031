"""Merge-on-read upserts on plain Parquet directories, whose cost scales with batch size rather than table size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanloom.operators.columns import aggregate
from loanloom.runtime import estimate_input_bytes, create_small_table
from loanloom.sources.formats import write_table
from loanloom.sources.storage import glob_paths

_MAX_RANGES = 32
_MAX_CANDIDATE_RANGES = 10_000


def list_committed_partitions(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Return N for each committed `prefix`=N directory under `path`, in ascending order."""
    markers = glob_paths(spark, path, f"{prefix}=*/_SUCCESS")
    return sorted(int(marker.split("/")[-2].split("=")[1]) for marker in markers)


def build_range_predicate(keys_df: DataFrame, column: str) -> str:
    """Build a SQL predicate covering all values of an integer column with a few ranges, split at the largest gaps."""
    for shift in range(10, 64, 8):
        bucketed_df = keys_df.filter(f"{column} IS NOT NULL").selectExpr(
            column, f"shiftright({column}, {shift}) AS stretch"
        )
        ranges_df = aggregate(
            bucketed_df, ["stretch"], low=f"min({column})", high=f"max({column})"
        )
        if (
            len(ranges := sorted(ranges_df.limit(_MAX_CANDIDATE_RANGES + 1).collect()))
            <= _MAX_CANDIDATE_RANGES
        ):
            break
    if not ranges:
        return "false"
    indices_by_gap = sorted(
        range(1, len(ranges)),
        key=lambda index: ranges[index - 1].high - ranges[index].low,
    )
    bounds = pairwise([0, *sorted(indices_by_gap[: _MAX_RANGES - 1]), len(ranges)])
    return " OR ".join(
        f"{column} BETWEEN {ranges[start].low}L AND {ranges[end - 1].high}L"
        for start, end in bounds
    )


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class MergeOnReadTable:
    """A keyed table stored as numbered batches of changes that are merged on read.

    `merge` reduces rows to one per key and must give the same result regardless of row order
    or grouping; by default, batches are simply appended. A batch is visible only once it is
    committed, and rewriting a batch number overwrites that batch, so interrupted or replayed upserts
    never lose or duplicate data.

    Once `snapshot_after` batches have accumulated and make up at least 20% of the data, the table is
    compacted into a snapshot. Older directories are then no longer read and can be expired. With
    `sort_by`, every file is sorted by that column and snapshots are range-partitioned on it, so
    filters on that column benefit from data skipping.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    merge: Callable[[DataFrame], DataFrame] = _identity
    snapshot_after: int = 50
    sort_by: str | None = None

    def next_batch_no(self) -> int:
        """Return the batch number following the last committed batch."""
        return max(self._live_folders().values(), default=-1) + 1

    def upsert(self, changes_df: DataFrame, batch_no: int | None = None) -> None:
        """Upsert a batch into the table. Streaming callers pass their own batch number."""
        batch_no = self.next_batch_no() if batch_no is None else batch_no
        merged_df = self.merge(changes_df)
        batch_df = (
            merged_df.sortWithinPartitions(self.sort_by) if self.sort_by else merged_df
        )
        write_table(batch_df, f"{self.path}/batch={batch_no}")
        if self._is_due_for_snapshot():
            snapshot_df = (
                self.read().orderBy(self.sort_by) if self.sort_by else self.read()
            )
            write_table(snapshot_df, f"{self.path}/snapshot={batch_no}")

    def read(self) -> DataFrame:
        """Return the current table contents, with one row per key."""
        live_dirs = list(self._live_folders())
        return (
            self.merge(self._scan(live_dirs))
            if len(live_dirs) > 1
            else self._scan(live_dirs)
        )

    def changes_before(self, batch_no: int) -> DataFrame:
        """Return the unmerged rows written before `batch_no`, so callers can filter by key before merging."""
        return self._scan(list(self._live_folders(before=batch_no)))

    def _is_due_for_snapshot(self) -> bool:
        live_dirs = list(self._live_folders())
        batch_dirs = [name for name in live_dirs if name.startswith("batch=")]
        if len(batch_dirs) < self.snapshot_after:
            return False
        return (
            estimate_input_bytes(self._scan(batch_dirs))
            >= estimate_input_bytes(self._scan(live_dirs)) / 5
        )

    def _live_folders(self, before: float = float("inf")) -> dict[str, int]:
        snapshots = [
            n
            for n in list_committed_partitions(self.spark, self.path, "snapshot")
            if n < before
        ][-1:]
        snapshot_no = max(snapshots, default=-1)
        batches = [
            n
            for n in list_committed_partitions(self.spark, self.path, "batch")
            if snapshot_no < n < before
        ]
        return {f"snapshot={n}": n for n in snapshots} | {
            f"batch={n}": n for n in batches
        }

    def _scan(self, dir_names: list[str]) -> DataFrame:
        if not dir_names:
            return create_small_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{name}" for name in dir_names)
        )


def open_upsert_table(
    spark: SparkSession, path: str, schema: StructType, key_cols: Sequence[str]
) -> MergeOnReadTable:
    """Open a table that keeps the row with the highest `batch_no` for each key."""

    def get_latest_rows(rows: DataFrame) -> DataFrame:
        value_cols_sql = ", ".join(
            name for name in schema.names if name not in key_cols
        )
        latest_df = aggregate(
            rows, key_cols, row=f"max_by(struct({value_cols_sql}), batch_no)"
        )
        return latest_df.selectExpr(
            *(name if name in key_cols else f"row.{name}" for name in schema.names)
        )

    return MergeOnReadTable(spark, path, schema, get_latest_rows)


def upsert_rows(
    path: str, rows: DataFrame, key_cols: Sequence[str], batch_no: int | None = None
) -> DataFrame:
    """Upsert `rows` into the table at `path` (see `open_upsert_table`) and return its contents."""
    spark = rows.sparkSession
    table = open_upsert_table(
        spark, path, rows.selectExpr("*", "0L AS batch_no").schema, key_cols
    )
    batch_no = table.next_batch_no() if batch_no is None else batch_no
    table.upsert(rows.selectExpr("*", f"{batch_no}L AS batch_no"), batch_no)
    return table.read().drop("batch_no")


def open_counter_table(
    spark: SparkSession, path: str, key_schema: str, count_cols: Sequence[str]
) -> MergeOnReadTable:
    """Open a table that sums counts per key across batches, sorted by the first key column."""
    key_cols = StructType.fromDDL(key_schema).names
    schema = ", ".join([key_schema, *(f"{name} bigint" for name in count_cols)])
    sum_exprs = {name: f"sum({name})" for name in count_cols}
    return MergeOnReadTable(
        spark,
        path,
        schema,
        lambda rows: aggregate(rows, key_cols, **sum_exprs),
        sort_by=key_cols[0],
    )
