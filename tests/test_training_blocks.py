"""Test that a task holds only a few blocks of training rows in memory, regardless of partition size."""

from loanloom.fields import ID_COL, LABEL_COL
from loanloom.models.data import training_data
from loanloom.operators.partials import reduce_partitions

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_arrow_batch_size_is_bounded_for_large_partition(spark):
    feature_names = [f"x{i}" for i in range(20)]
    df = spark.range(200_000).selectExpr(
        f"id AS {ID_COL}",
        f"id % 2 AS {LABEL_COL}",
        *(f"id AS {name}" for name in feature_names),
    )
    with training_data(df, feature_names) as data:
        max_batch_bytes = reduce_partitions(
            data.blocks.coalesce(1),
            lambda batches: (batch.nbytes for batch in batches),
            max,
        )
    assert max_batch_bytes < 8 << 20
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None
