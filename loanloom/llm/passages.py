"""Passage-level deduplication: remove passages that already appear in an earlier document.

Every text is sketched once, and only texts with a key collision are read again. Colliding paragraphs
are verified by exact Jaccard similarity and clustered into connected components; colliding windows
are grouped by a hash of all their words. Each cluster is kept in its earliest document. In later
documents, adjacent matches are merged into spans, and spans of at least `min_words` words are removed.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanloom.llm.components import with_component
from loanloom.llm.frames import (
    join_results,
    digest,
    select_distinct_texts,
    map_texts,
    merge_spans,
    replace_spans,
    repartition_if_few_splits,
    sanitize_text,
)
from loanloom.llm.jaccard import BLOCK_MEMBERS, find_jaccard_edges
from loanloom.llm.passage_sketch import Sketcher
from loanloom.llm.shared_keys import find_shared_key_positions
from loanloom.operators.skew import join_lookup
from loanloom.runtime import keeps_only_result, materialize

_UNITS_SCHEMA = """
    rank bigint,
    paragraphs array<struct<
        start: int, end: int, word: int, n_words: int, set_key: binary, bands: array<bigint>, shingles: array<bigint>
    >>,
    start array<int>, end array<int>, word array<int>, key array<bigint>, hash array<bigint>
"""
_MATCH_COLS = ("rank", "start", "end", "word", "n_words", "original")
_TEXTS_PER_BATCH = 128


@keeps_only_result
def _build_sketches(docs: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Return `text_key`, `first_id` (minimum id), `n_words` and `places` for each distinct text.

    `places` holds the positions of shared keys, if any. The keys are dropped, as they are about as large as the texts.
    """

    def sketch_batch(texts: pa.StringArray) -> list:
        return list(zip(*map(sketcher.keys, texts.to_pylist())))

    sketches = map_texts(
        repartition_if_few_splits(docs.select("doc_id", "text")),
        sketch_batch,
        "n_words bigint, keys array<bigint>",
    )
    distinct_texts = sketches.groupBy(digest(sanitize_text()).alias("text_key")).agg(
        F.min("doc_id").alias("first_id"),
        F.first("n_words").alias("n_words"),
        F.first("keys").alias("keys"),
    )
    indexed_texts = materialize(
        distinct_texts.withColumn("text_no", F.monotonically_increasing_id())
    )
    return indexed_texts.join(
        find_shared_key_positions(indexed_texts), "text_no", "left"
    ).drop("text_no", "keys")


def _find_collisions(sketches: DataFrame) -> DataFrame:
    """Return texts that share a key with another text, with the key positions (`places`) and a `rank` by `first_id`."""
    ordered = sketches.where("places IS NOT NULL").orderBy(
        F.asc_nulls_last("first_id"), "text_key"
    )
    return materialize(
        ordered.select(
            "text_key",
            "first_id",
            "places",
            F.monotonically_increasing_id().alias("rank"),
        )
    )


def _extract_colliding_units(
    docs: DataFrame, collisions: DataFrame, sketcher: Sketcher
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_UNITS_SCHEMA))

    def extract_units(rank: int, text: str, places: list[int]) -> dict:
        paragraphs, windows = sketcher.colliding_units(text, places)
        return dict(
            zip(
                schema.names,
                [rank, paragraphs, *windows[:3].astype("int32"), *windows[3:]],
            )
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _TEXTS_PER_BATCH):
                rows = batch.slice(start, _TEXTS_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [extract_units(**row) for row in rows], schema
                )

    texts = select_distinct_texts(
        docs, materialize(collisions.select("text_key"))
    ).join(collisions, "text_key")
    return materialize(
        texts.select("rank", "text", "places").mapInArrow(
            process_batches, _UNITS_SCHEMA
        )
    )


def _cluster_paragraphs(
    units: DataFrame, threshold: float, block_members: int
) -> DataFrame:
    """Match each paragraph or group of short paragraphs to its component's earliest text, returning `_MATCH_COLS`."""
    paragraphs = units.select("rank", F.inline("paragraphs"))
    shingle_sets = paragraphs.groupBy("set_key").agg(
        F.min("rank").alias("earliest"),
        F.first("bands").alias("bands"),
        F.first("shingles").alias("shingles"),
    )
    nodes = materialize(
        shingle_sets.withColumn("node", F.monotonically_increasing_id())
    )
    clustered = with_component(
        nodes, find_jaccard_edges(nodes, threshold, block_members), "earliest"
    )
    originals = materialize(clustered.selectExpr("set_key", "component AS original"))
    return join_lookup(paragraphs, originals, ["set_key"], ["rank"]).select(
        *_MATCH_COLS
    )


def _cluster_windows(units: DataFrame, n_words: int) -> DataFrame:
    """Match each window that occurs in multiple texts to the earliest of them, returning `_MATCH_COLS`."""
    windows = units.select(
        "rank", F.inline(F.arrays_zip("start", "end", "word", "key", "hash"))
    )
    rank_bounds = windows.groupBy("key", "hash").agg(
        F.min("rank").alias("original"), F.max("rank").alias("latest")
    )
    duplicates = materialize(rank_bounds.where("original < latest").drop("latest"))
    return (
        windows.join(duplicates, ["key", "hash"])
        .withColumn("n_words", F.lit(n_words))
        .select(*_MATCH_COLS)
    )


def _find_long_spans(matches: DataFrame, min_words: int) -> DataFrame:
    """Merge contiguous matches and return (rank, start, end, original) for spans of at least `min_words` words."""
    word_spans = matches.withColumns(
        {
            "chars": F.struct("start", "end"),
            "start": F.col("word"),
            "end": F.col("word") + F.col("n_words"),
        }
    )
    # Rank short matches last so that boilerplate next to a copied passage does not determine its source.
    source = F.struct(
        F.greatest(min_words - F.col("n_words"), F.lit(0)).alias("lacking"), "original"
    )
    char_bounds = F.min("chars.start").alias("first_char"), F.max("chars.end").alias(
        "last_char"
    )
    merged = merge_spans(
        word_spans, "rank", *char_bounds, F.min(source).alias("source")
    )
    long_spans = merged.where(F.col("end") - F.col("start") >= min_words)
    return long_spans.selectExpr(
        "rank", "first_char AS start", "last_char AS end", "source.original"
    )


@keeps_only_result
def _find_repeats_by_text(
    docs: DataFrame, sketcher: Sketcher, block_members: int
) -> DataFrame:
    sketches = _build_sketches(docs, sketcher)
    collisions = _find_collisions(sketches)
    units = _extract_colliding_units(docs, collisions, sketcher)
    paragraphs = _cluster_paragraphs(units, sketcher.threshold, block_members)
    duplicates = paragraphs.union(_cluster_windows(units, sketcher.min_words)).where(
        "original < rank"
    )
    spans = materialize(_find_long_spans(duplicates, sketcher.min_words))

    original_ids = collisions.selectExpr("rank AS original", "first_id AS original_id")
    span_struct = F.struct("start", "end", "original_id")
    grouped_spans = join_lookup(spans, original_ids, ["original"], ["rank"]).groupBy(
        "rank"
    )
    spans_by_rank = grouped_spans.agg(
        F.sort_array(F.collect_list(span_struct)).alias("spans")
    ).join(collisions, "rank")
    texts_with_spans = sketches.join(
        spans_by_rank.select("text_key", "spans"), "text_key", "left"
    )
    eligible_texts = texts_with_spans.where(F.col("n_words") >= sketcher.min_words)
    return eligible_texts.select(
        "text_key", F.struct("first_id", "spans").alias("repeats")
    )


def find_repeats(
    docs: DataFrame, sketcher: Sketcher = Sketcher(), block_members: int = BLOCK_MEMBERS
) -> DataFrame:
    """Add `repeats`: the disjoint (start, end, original_id) spans to remove from each full text, in code points.

    A paragraph of any length, or a group of short paragraphs, matches if its component includes one from
    an earlier document. A window of `min_words` words matches if it also occurs in an earlier document.
    Adjacent matches are merged into spans, and only spans of at least `min_words` words are reported, so
    an isolated licence line is kept. A span's original is the earliest source among its matches of at
    least that length, falling back to the source of its longest match.

    Documents are ordered by id, with nulls last and ties broken by digest. Repetition within a document
    is ignored, as are texts that are null or too short. Rows with the same id and text are treated as
    one document and get the same result.
    """
    joined = join_results(
        docs,
        digest(sanitize_text()),
        _find_repeats_by_text(docs, sketcher, block_members),
    )
    first_id = F.col("repeats.first_id")
    is_exact_duplicate = first_id.isNotNull() & ~first_id.eqNullSafe(F.col("doc_id"))
    full_span = F.struct(
        F.lit(0).alias("start"),
        F.length(sanitize_text()).alias("end"),
        first_id.alias("original_id"),
    )
    repeats = F.coalesce(
        F.when(is_exact_duplicate, F.array(full_span)), "repeats.spans", F.array()
    )
    return joined.withColumn("repeats", repeats)


def remove_repeats(
    docs: DataFrame, sketcher: Sketcher = Sketcher(), block_members: int = BLOCK_MEMBERS
) -> DataFrame:
    """Run `find_repeats` and remove the resulting spans from `text`. All rows are kept, and null texts stay null."""
    docs_with_repeats = find_repeats(docs, sketcher, block_members)
    return docs_with_repeats.withColumn(
        "text", replace_spans(F.col("text"), F.col("repeats"))
    )
