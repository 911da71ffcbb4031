"""Find the keys that each text shares with other texts, using one compact shuffle.

Nearly all keys are unique, so they are shuffled as per-bucket arrays and only shared keys are
expanded into rows. A key duplicated within a batch is already known to be shared. Only one
occurrence goes to the key's bucket and the rest are salted, so that a hot key, such as a
boilerplate line, does not skew a single task.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.runtime import estimate_input_bytes

_BUCKET_SCHEMA = "bucket int, key array<bigint>, text_no array<bigint>, place array<int>, is_shared array<boolean>"
_BYTES_PER_BUCKET = 4 << 20
_TEXTS_PER_BATCH = 2048


def _find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of duplicated keys and the indices of all but one occurrence of each."""
    order = keys.argsort()
    is_duplicate = np.zeros(len(keys), bool)
    pair_starts = np.flatnonzero(np.diff(keys[order]) == 0)
    is_duplicate[order[pair_starts]] = is_duplicate[order[pair_starts + 1]] = True
    return is_duplicate, order[pair_starts + 1]


def _bucket_keys(
    batches: Iterator[pa.RecordBatch], bucket_count: int
) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch.slice(i, _TEXTS_PER_BATCH)
        for batch in batches
        for i in range(0, len(batch), _TEXTS_PER_BATCH)
    ):
        keys, lengths = (
            texts["keys"].flatten().to_numpy(),
            texts["keys"].value_lengths().to_numpy(),
        )
        text_ids = texts["text_no"].to_numpy().repeat(lengths)
        positions = (
            np.arange(len(keys)) - (lengths.cumsum() - lengths).repeat(lengths)
        ).astype(np.int32)
        is_shared, duplicate_indices = _find_duplicate_keys(keys)
        buckets = (keys % bucket_count).astype(np.min_scalar_type(bucket_count))
        buckets[duplicate_indices] = (
            keys[duplicate_indices] ^ text_ids[duplicate_indices]
        ) % bucket_count
        order, bucket_sizes = buckets.argsort(kind="stable"), np.bincount(buckets)
        nonempty_buckets = np.flatnonzero(bucket_sizes).astype(np.int32)
        offsets = np.append(0, bucket_sizes[nonempty_buckets].cumsum()).astype(np.int32)
        arrays = [
            pa.ListArray.from_arrays(offsets, values[order])
            for values in (keys, text_ids, positions, is_shared)
        ]
        yield pa.record_batch(
            [nonempty_buckets, *arrays],
            names=["bucket", "key", "text_no", "place", "is_shared"],
        )


def _find_shared_keys_in_bucket(bucket: pa.Table) -> pa.Table:
    keys, text_ids, positions, is_shared = (
        bucket[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        for name in ("key", "text_no", "place", "is_shared")
    )
    is_shared = is_shared | _find_duplicate_keys(keys)[0]
    return pa.table({"text_no": text_ids[is_shared], "place": positions[is_shared]})


def find_shared_key_positions(texts: DataFrame) -> DataFrame:
    """Return (text_no, places) for rows that share keys with another row, where `places` indexes into `keys`.

    `texts` must be a stored table whose `keys` are distinct within each row.
    """
    partition_count = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_count = max(
        4 * partition_count, estimate_input_bytes(texts) // _BYTES_PER_BUCKET
    )
    buckets = texts.select("text_no", "keys").mapInArrow(
        partial(_bucket_keys, bucket_count=bucket_count), _BUCKET_SCHEMA
    )
    shared = buckets.groupBy("bucket").applyInArrow(
        _find_shared_keys_in_bucket, "text_no bigint, place int"
    )
    return shared.groupBy("text_no").agg(F.collect_list("place").alias("places"))
