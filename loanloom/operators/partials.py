"""Matrix-product aggregations: NumPy computes partial aggregates per partition and Spark merges them."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructType

from loanloom.functions.sql import quoted
from loanloom.runtime import is_small

PACKED_SCHEMA = StructType().add("packed", BinaryType())
FAN_IN = 32


def as_doubles(columns: Sequence[str]) -> list[str]:
    """Build select expressions that cast columns to double with positional aliases, for `to_matrix`."""
    return [f"double({quoted(name)}) AS x{index}" for index, name in enumerate(columns)]


def to_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Convert Arrow double columns to a column-major matrix, mapping nulls to NaN."""
    return np.stack([column.to_numpy(zero_copy_only=False) for column in columns]).T


def pack(value: object) -> pa.RecordBatch:
    """Serialize arrays, or lists and tuples of them, into one `PACKED_SCHEMA` row to pass between tasks."""
    return pa.record_batch(
        {
            "packed": pa.array(
                [pickle.dumps(value, pickle.HIGHEST_PROTOCOL)], pa.binary()
            )
        }
    )


def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator:
    """Deserialize the values in rows created by `pack`."""
    return (
        pickle.loads(payload.as_buffer())
        for batch in batches
        for payload in batch["packed"]
    )


def add(left, right):
    """Return the element-wise sum of two arrays, equal-length lists of arrays, or dicts of arrays."""
    if isinstance(left, dict):
        return (
            left
            | right
            | {key: add(left[key], right[key]) for key in left.keys() & right.keys()}
        )
    if isinstance(left, list | tuple):
        return [add(a, b) for a, b in zip(left, right, strict=True)]
    return left + right


def reduce_partitions(
    df: DataFrame,
    aggregate_fn: Callable[[Iterator[pa.RecordBatch]], Iterator],
    merge_fn: Callable = add,
    partition_count: int | None = None,
):
    """Merge the fixed-size partial aggregates that `aggregate_fn` yields for each partition.

    Uses a tree reduction, so neither the driver nor any task receives more than about `FAN_IN`
    partial aggregates, regardless of the partition count. Returns None if there is nothing to merge.
    """

    def merge_and_pack(partials: Iterator) -> Iterator[pa.RecordBatch]:
        for first in partials:
            yield pack(reduce(merge_fn, chain([first], partials)))

    partials_df = df.mapInArrow(
        lambda batches: merge_and_pack(aggregate_fn(batches)), PACKED_SCHEMA
    )
    remaining_partitions = partition_count or (
        1 if is_small(df) else df.rdd.getNumPartitions()
    )
    while remaining_partitions > FAN_IN:
        remaining_partitions = math.ceil(remaining_partitions / FAN_IN)
        partials_df = partials_df.repartition(remaining_partitions).mapInArrow(
            lambda batches: merge_and_pack(unpack(batches)), PACKED_SCHEMA
        )
    partials = list(unpack(partials_df.toArrow().to_batches()))
    return reduce(merge_fn, partials) if partials else None
