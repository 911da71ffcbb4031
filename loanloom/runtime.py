"""Helpers for running multi-step jobs: caching, lineage truncation, size estimation and concurrency."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanloom.sources.storage import resolve_hadoop_path

SMALL_TABLE_SETTING = "spark.loanloom.smallTableBytes"
SMALL_TABLE_BYTES = 8 << 20
_MIN_FILE_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 256 << 10
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_HUGE_METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit", "8000"
_MATERIALIZATION_SCOPE: ContextVar[ExitStack | None] = ContextVar(
    "copy_scope", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loanloom-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/loanloom/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def session_default(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily apply a setting, unless it is already set explicitly on the session."""
    with ExitStack() as stack:
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
            stack.callback(spark.conf.unset, key)
        yield


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which each write's shuffle files are removed as soon as it finishes."""
    return session_default(spark, _SHUFFLE_CLEANUP_SETTING, "true")


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that skips whole-stage codegen when a wide plan's method is too large to JIT-compile."""
    return session_default(spark, *_HUGE_METHOD_LIMIT_SETTING)


def _write_temp_copy(df: DataFrame) -> str:
    """Write `df` to a temporary path. The copy supersedes its shuffle files, so Spark can remove them immediately."""
    spark = df.sparkSession
    path = new_temp_path(spark, "intermediate")
    with eager_shuffle_cleanup(spark):
        df.write.parquet(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` under the shared directory and read it back, so it is computed once and survives executor loss.

    The copy is deleted when the application ends or the enclosing `short_lived_copies` block exits.
    """
    if (scope := _MATERIALIZATION_SCOPE.get()) is not None:
        return scope.enter_context(temporary_copy(df))
    spark = df.sparkSession
    path = _write_temp_copy(df)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_copy(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize `df` and delete the copy when the block exits. Intended for per-iteration intermediate state."""
    spark = df.sparkSession
    path = _write_temp_copy(df)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        file_system.delete(hadoop_path, True)


@contextmanager
def short_lived_copies() -> Iterator[None]:
    """On exit, delete all tables materialized in the block, including those created via `run_concurrently`."""
    with ExitStack() as scope:
        scope.callback(_MATERIALIZATION_SCOPE.reset, _MATERIALIZATION_SCOPE.set(scope))
        yield


def keeps_only_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and then delete its materialized intermediate tables."""

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_context = copy_context()
        with short_lived_copies():
            return outer_context.run(materialize, build(*args, **kwargs))

    return wrapper


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for reuse across actions within the block. Lost partitions are recomputed."""
    if df.is_cached:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of `df` from the plan statistics that Spark uses for broadcast decisions.

    Spark reports a very large size for inputs without statistics.
    """
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(index).stats().sizeInBytes()))
        for index in range(leaf_nodes.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the input of `df` is small enough for a single task, making skew irrelevant."""
    return estimate_input_bytes(df) < int(
        df.sparkSession.conf.get(SMALL_TABLE_SETTING, str(SMALL_TABLE_BYTES))
    )


def spread(
    df: DataFrame, key: str, bytes_per_task: int = _MIN_BYTES_PER_TASK
) -> DataFrame:
    """Repartition by a unique `key` to increase parallelism when the input is too small for Spark to split.

    Larger inputs are returned unchanged, without a shuffle.
    """
    input_bytes = estimate_input_bytes(df)
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, input_bytes // bytes_per_task
    )
    num_splits = input_bytes // _MIN_FILE_SPLIT_BYTES + 1
    return (
        df.repartition(num_tasks, key)
        if input_bytes < 3 * _MIN_FILE_SPLIT_BYTES and num_tasks > 2 * num_splits
        else df
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising an error instead of truncating if it exceeds `max_rows`."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows:,} {description}")
    return rows


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from local rows, using Arrow so that Spark knows its exact size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable, at_once: int | None = None
) -> list:
    """Run independent Spark actions in parallel and return their results in order. `at_once` limits concurrency."""
    with ThreadPoolExecutor(at_once or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
