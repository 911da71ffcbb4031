"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from loanloom.functions.sql import quoted
from loanloom.llm.batches import CHUNK_BYTES, iter_chunks
from loanloom.operators.skew import join_lookup
from loanloom.runtime import estimate_input_bytes, is_small

_MIN_BYTES_PER_TASK = 512 << 10
_MIN_FILE_SPLIT_BYTES = 4 << 20


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def digest(value: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash, used in place of the text as a join or grouping key."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def row_digest(*columns: str) -> Column:
    """Hash several columns into one digest, distinguishing null from every non-null value."""
    return digest(F.to_json(F.struct(*columns)))


def id_sort_key(id_col: str, tie_breaker: Column | str) -> Column:
    """Build a struct sort key that orders ids ascending with nulls last. Its `id` field holds the id."""
    tie_col = F.col(tie_breaker) if isinstance(tie_breaker, str) else tie_breaker
    return F.struct(
        F.isnull(id_col).alias("unnamed"),
        F.col(id_col).alias("id"),
        tie_col.alias("tie"),
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast join hint if the estimated input size is small enough."""
    return F.broadcast(df) if is_small(df) else df


def repartition_if_few_splits(df: DataFrame) -> DataFrame:
    """Repartition an input that has too few file splits to use all cores. Larger inputs are not shuffled."""
    input_bytes = estimate_input_bytes(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(parallelism, input_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(n_tasks)
        if n_tasks > 1 and input_bytes < parallelism * _MIN_FILE_SPLIT_BYTES
        else df
    )


def _passthrough_columns(df: DataFrame, result_cols: Sequence[str]) -> list[str]:
    overwritten = {name.lower() for name in result_cols}
    return [name for name in df.columns if name.lower() not in overwritten]


def join_results(
    df: DataFrame, join_key: Column, results: DataFrame, spread_by: str = "doc_id"
) -> DataFrame:
    """Left join `results` onto `df`, matching `join_key` to the first column of `results`, which must be unique.

    Input columns are temporarily aliased to avoid name collisions in the join.
    """
    key_col, *result_cols = results.columns
    aliases = {
        f"_kept_{i}": name
        for i, name in enumerate(_passthrough_columns(df, result_cols))
    }
    keyed = df.select(
        join_key.alias(key_col),
        F.col(spread_by).alias("_spread"),
        *(F.col(quoted(name)).alias(alias) for alias, name in aliases.items()),
    )
    joined = join_lookup(keyed, results, [key_col], ["_spread"], "left")
    return joined.select(
        *(F.col(alias).alias(name) for alias, name in aliases.items()), *result_cols
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.StringArray], Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to chunks of whole texts and add the columns it returns, as defined by `schema`.

    Only the text column is sent to Python and results are streamed back per chunk, so worker memory
    scales with `chunk_bytes`.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def to_struct_array(columns: Sequence) -> pa.StructArray:
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(columns, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in (
            chunk for texts in batches for chunk in iter_chunks(texts, chunk_bytes)
        ):
            yield to_struct_array(func(chunk))
        pa.default_memory_pool().release_unused()

    # Use a generator expression rather than a projection so a downstream filter cannot re-evaluate the UDF.
    results = F.inline(F.array(F.arrow_udf(apply, return_type)(sanitize_text())))
    return df.select(*map(quoted, _passthrough_columns(df, return_type.names)), results)


def select_distinct_texts(docs: DataFrame, text_keys: DataFrame) -> DataFrame:
    """Return one `text` for each `text_key` in `text_keys`.

    Duplicates are dropped before the shuffle, and a small key set is broadcast to filter the scan.
    """
    texts = docs.select(sanitize_text().alias("text")).withColumn(
        "text_key", digest(F.col("text"))
    )
    return texts.dropDuplicates(["text_key"]).join(
        broadcast_if_small(text_keys), "text_key", "left_semi"
    )


def merge_spans(spans: DataFrame, key_col: str, *aggregates: Column) -> DataFrame:
    """Merge overlapping or adjacent (start, end) spans per `key_col`, returning one row per merged span."""
    window = Window.partitionBy(key_col).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    grouped = flagged.withColumn("stretch", F.count_if("opens").over(window)).groupBy(
        key_col, "stretch"
    )
    return grouped.agg(
        F.min("start").alias("start"), F.max("end").alias("end"), *aggregates
    ).drop("stretch")


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each contiguous range of `text` covered by the sorted (start, end) `spans` with `replacement`.

    Texts without spans stay in the JVM.
    """

    def replace_in_text(content: str, span_list: list[dict]) -> str:
        segments, max_end = [], 0
        for span in span_list:
            if span["start"] > max_end or not segments:
                segments.append(content[max_end : span["start"]])
            max_end = max(max_end, span["end"])
        return replacement.join([*segments, content[max_end:]])

    def apply(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [
                content and replace_in_text(content, span_list)
                for content, span_list in rows
            ],
            pa.string(),
        )

    return F.coalesce(
        F.arrow_udf(apply, "string")(
            F.when(F.size(spans) > 0, F.make_valid_utf8(text)), spans
        ),
        text,
    )
