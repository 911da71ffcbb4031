"""A positional inverted index with phrase and proximity search, using only built-in DataFrame functions.

Postings identify texts by digest, so duplicate texts produce a single candidate. Each search starts
from the postings of the query's rarest term. The long posting lists of common terms are only probed
with (text, position) in the join key, which avoids skew regardless of term frequency.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanloom.llm.frames import digest, repartition_if_few_splits, sanitize_text
from loanloom.operators.skew import join_lookup
from loanloom.runtime import is_small, materialize

# A word is a run of ASCII letters, ASCII digits and any non-ASCII characters.
WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"


def extract_words(text: Column) -> Column:
    """Split a text into an array of words, lowercasing only ASCII letters."""
    is_ascii = F.octet_length(text) == F.length(text)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def _prune_postings(postings: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Prefilter postings with a broadcast semi join if `lookup` is small. Otherwise rely on the downstream join."""
    if not is_small(lookup):
        return postings
    return postings.join(
        F.broadcast(lookup.select(join_key).distinct()), join_key, "left_semi"
    )


@dataclass(frozen=True)
class PositionalIndex:
    """An inverted index of `postings` (term, text_key, 0-based position) and term `frequencies` (term, frequency).

    `text_key` is `digest(sanitize_text())`. Search methods take a DataFrame with a unique, non-null
    `query` and a `terms` array as produced by `extract_words`. They return `query`, `text_key` and the
    word positions `start` and `end` (exclusive) of each match. A query without terms matches nothing.
    """

    postings: DataFrame
    frequencies: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, terms: DataFrame | None = None, folder: str | None = None
    ) -> "PositionalIndex":
        """Build an index over full texts, optionally persisting it as Parquet in a new `folder`.

        If all query terms are known up front, pass them in the `term` column of `terms` so other words may be pruned.
        """

        def store_table(name: str, df: DataFrame) -> DataFrame:
            if folder is None:
                return materialize(df)
            df.write.parquet(f"{folder}/{name}")
            return docs.sparkSession.read.parquet(f"{folder}/{name}")

        texts = repartition_if_few_splits(
            docs.select(sanitize_text().alias("text"))
        ).withColumn("text_key", digest(F.col("text")))
        postings = texts.select(
            "text_key",
            F.posexplode(extract_words(F.col("text"))).alias("position", "term"),
        )
        postings = store_table(
            "postings",
            postings if terms is None else _prune_postings(postings, terms, "term"),
        )
        return cls(
            postings,
            store_table(
                "frequencies",
                postings.groupBy("term").agg(F.count("*").alias("frequency")),
            ),
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "PositionalIndex":
        """Load an index that `build` wrote to `folder`."""
        return cls(
            spark.read.parquet(f"{folder}/postings"),
            spark.read.parquet(f"{folder}/frequencies"),
        )

    def phrase_matches(self, queries: DataFrame) -> DataFrame:
        """Return all exact phrase matches for each query, including overlapping matches."""
        query_terms = self._rarest_first(queries)
        anchors = self._anchors(query_terms).withColumn(
            "start", F.col("position") - F.col("offset")
        )
        candidates = anchors.selectExpr(
            "query", "text_key", "start", "start + length AS end"
        ).distinct()
        # The second-rarest term eliminates almost all false positives, so probe the remaining terms in one join.
        filtered = self._intersect(
            materialize(candidates),
            query_terms.filter("rarity = 2"),
            "least(end - start - 1, 1)",
        )
        return self._intersect(
            materialize(filtered), query_terms.filter("rarity > 2"), "end - start - 2"
        )

    def proximity_matches(self, queries: DataFrame, width: int) -> DataFrame:
        """Return spans of at most `width` words that contain all of a query's distinct terms, in any order.

        Only the shortest match starting at each term occurrence is returned.
        """
        query_terms = self._rarest_first(
            queries.withColumn("terms", F.array_distinct("terms"))
        )
        anchors = materialize(
            self._anchors(query_terms)
            .selectExpr("query", "text_key", "position AS anchor")
            .distinct()
        )
        probes = join_lookup(anchors, query_terms, ["query"], ["text_key"]).selectExpr(
            "*",
            f"explode(sequence(anchor div {width} - 1, anchor div {width} + 1)) AS stretch",
        )
        postings = self._postings_for(query_terms, anchors).selectExpr(
            "*", f"position div {width} AS stretch"
        )
        nearby_hits = probes.join(postings, ["text_key", "stretch", "term"]).filter(
            f"abs(position - anchor) < {width}"
        )
        hits_by_anchor = nearby_hits.groupBy(
            "query", "text_key", "anchor", "length"
        ).agg(F.sort_array(F.collect_list(F.struct("position", "term"))).alias("found"))
        suffixes_expr = (
            "transform(found, (word, i) -> slice(found, i + 1, size(found)))"
        )
        suffixes = hits_by_anchor.selectExpr("*", f"explode({suffixes_expr}) AS tail")
        spans = suffixes.filter("size(array_distinct(tail.term)) = length").selectExpr(
            "query",
            "text_key",
            "tail[0].position AS start",
            "tail[array_position(tail.term, element_at(array_distinct(tail.term), -1)) - 1].position + 1 AS end",
        )
        return spans.filter(f"end - start <= {width}").distinct()

    def _rarest_first(self, queries: DataFrame) -> DataFrame:
        """Return one row per (`query`, `offset`) with its `term`, the query `length` and a `rarity` rank (1 = rarest)."""
        terms = queries.selectExpr(
            "query", "size(terms) AS length", "posexplode(terms) AS (offset, term)"
        )
        term_frequencies = join_lookup(
            terms, self.frequencies, ["term"], ["query"], "left"
        )
        rarity = F.row_number().over(
            Window.partitionBy("query").orderBy(
                F.asc_nulls_first("frequency"), "offset"
            )
        )
        return materialize(
            term_frequencies.select(
                "query", "length", "offset", "term", rarity.alias("rarity")
            )
        )

    def _anchors(self, query_terms: DataFrame) -> DataFrame:
        return join_lookup(
            self.postings,
            query_terms.filter("rarity = 1"),
            ["term"],
            ["text_key", "position"],
        )

    def _postings_for(self, query_terms: DataFrame, candidates: DataFrame) -> DataFrame:
        return _prune_postings(
            _prune_postings(self.postings, candidates, "text_key"), query_terms, "term"
        ).distinct()

    def _intersect(
        self, candidates: DataFrame, query_terms: DataFrame, term_count_expr: str
    ) -> DataFrame:
        """Return the candidates for which all of their `query_terms` occur at the expected offsets.

        `term_count_expr` is a SQL expression for the number of terms that must match.
        """
        probes = join_lookup(
            candidates, query_terms, ["query"], ["text_key"]
        ).selectExpr("*", "start + offset AS position")
        hits = probes.join(
            self._postings_for(query_terms, candidates),
            ["text_key", "position", "term"],
            "left_semi",
        )
        matches = (
            hits.groupBy(*candidates.columns)
            .count()
            .filter(f"count = {term_count_expr}")
            .drop("count")
        )
        return matches.union(candidates.filter(f"{term_count_expr} <= 0"))
