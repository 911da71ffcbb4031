"""Helpers to deduplicate a stream and write it to a sink."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanloom.runtime import cached, short_lived_copies
from loanloom.sources.output import Output


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings. Without `interval_seconds`, the query processes available data and stops."""

    files_per_batch: int | None = None
    interval_seconds: int | None = None


AVAILABLE_NOW = TriggerConfig()


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive."""

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    # Stateful deduplication has no map-side combine, so without this every duplicate of a hot key would go to one task.
    return stream.mapInArrow(deduplicate_arrow_batches, stream.schema).dropDuplicates(
        [key]
    )


def run_stream(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    output: Output,
    pace: TriggerConfig,
) -> None:
    """Pass each micro-batch and its number to `sink`, resuming from the checkpoint in `output`."""

    def write_batch(batch: DataFrame, batch_no: int) -> None:
        with cached(batch), short_lived_copies():
            # Materialize the whole batch so the stream's state is updated exactly once.
            batch.count()
            sink(batch, batch_no)

    writer = stream.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", output.path("checkpoint")
    )
    if pace.interval_seconds:
        writer = writer.trigger(processingTime=f"{pace.interval_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    writer.start().awaitTermination()
