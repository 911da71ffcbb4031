"""Detect benchmark contamination in documents using phrase search over a positional index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.frames import join_results, digest, merge_spans, sanitize_text
from loanloom.llm.positional_index import WORD_PATTERN, PositionalIndex, extract_words
from loanloom.operators.skew import join_lookup
from loanloom.runtime import keeps_only_result, materialize

WINDOW_WORDS = 10


def build_benchmark_ngrams(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the distinct n-grams of `window_words` words per `item_id`, as `terms` with their digest as `query`.

    A shorter item yields a single n-gram, and an item with no words yields none.
    """
    items = benchmark.select(
        "item_id", extract_words(sanitize_text()).alias("words")
    ).filter("size(words) > 0")
    starts = items.selectExpr(
        "*",
        f"explode(sequence(1, greatest(size(words) - {window_words} + 1, 1))) AS start",
    )
    ngrams = starts.selectExpr(
        "item_id", f"slice(words, start, {window_words}) AS terms"
    ).distinct()
    return ngrams.withColumn("query", digest(F.array_join("terms", " ")))


def _merge_hit_spans(matches: DataFrame) -> DataFrame:
    """Merge each text's matches into disjoint `hit_spans` and count the words they cover as `n_hit`."""
    return (
        merge_spans(matches, "text_key")
        .groupBy("text_key")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("hit_spans"),
        )
    )


@keeps_only_result
def _find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, window_words: int, slack: int
) -> DataFrame:
    ngrams = materialize(build_benchmark_ngrams(benchmark, window_words))
    index = PositionalIndex.build(
        docs, materialize(ngrams.select(F.explode("terms").alias("term")).distinct())
    )
    queries = ngrams.select("query", "terms").distinct()
    search_results = (
        index.proximity_matches(queries, window_words + slack)
        if slack
        else index.phrase_matches(queries)
    )
    matches = materialize(search_results)
    matched_queries = matches.select("text_key", "query").distinct()
    matched_items = join_lookup(
        matched_queries, ngrams.select("query", "item_id"), ["query"], ["text_key"]
    )
    items_by_text = matched_items.groupBy("text_key").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return _merge_hit_spans(matches).join(items_by_text, "text_key")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slack: int = 0,
) -> DataFrame:
    """Add columns describing each full text's n-gram overlap with a benchmark (item_id, text).

    N-grams come from `build_benchmark_ngrams`. `n_hit` counts how many of the text's `n_words` fall inside
    a match, `hit_spans` gives their word positions, `item_ids` lists the matched items, and `contaminated`
    is true if any word matches. Items with a null id count as matches but are not listed. With `slack`, an
    n-gram also matches if its distinct words occur in any order within `window_words` + `slack` words.
    """
    joined = join_results(
        docs,
        digest(sanitize_text()),
        _find_contaminated_texts(docs, benchmark, window_words, slack),
    )
    return joined.withColumns(
        {
            "n_words": F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast(
                "bigint"
            ),
            "n_hit": F.coalesce("n_hit", F.lit(0)),
            "hit_spans": F.coalesce("hit_spans", F.array()),
            "item_ids": F.coalesce("item_ids", F.array()),
            "contaminated": F.col("n_hit").isNotNull(),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slack: int = 0,
) -> DataFrame:
    """Drop the rows flagged by `find_contamination` and return the rest unchanged."""
    packed = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return (
        find_contamination(packed, benchmark, window_words, slack)
        .filter("NOT contaminated")
        .select("row.*")
    )
