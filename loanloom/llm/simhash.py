"""Near-duplicate document detection using SimHash (Charikar 2002) and vantage-point trees."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.components import with_component
from loanloom.llm.frames import (
    map_texts,
    row_digest,
    id_sort_key,
    repartition_if_few_splits,
)
from loanloom.llm.vantage import hamming_join
from loanloom.operators.skew import join_lookup
from loanloom.runtime import keeps_only_result, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a signed 64-bit fingerprint of the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A to Z are lowercased. Every occurrence of a shingle counts.
    A text with fewer than `shingle_words` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    return int.from_bytes(
        np.packbits(2 * bits.sum(axis=0, dtype=np.uint32) > len(bits)).tobytes(),
        signed=True,
    )


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a bigint `fingerprint` column containing the `simhash` of each full text."""

    def compute_fingerprints(texts: pa.StringArray) -> list:
        return [
            [
                simhash(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    return map_texts(docs, compute_fingerprints, "fingerprint bigint")


@keeps_only_result
def _find_fingerprint_components(ranked: DataFrame, max_distance: int) -> DataFrame:
    """Label each distinct `fingerprint` with the minimum `rank` in its connected component.

    Fingerprints are deduplicated before the similarity join.
    """
    nodes = materialize(
        ranked.groupBy(F.col("fingerprint").alias("node")).agg(
            F.min("rank").alias("rank")
        )
    )
    labelled = with_component(
        nodes, hamming_join(nodes, max_distance, spanning=True), "rank"
    )
    return labelled.selectExpr("node AS fingerprint", "component")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum ID in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Null and empty texts
    have fingerprint 0 and are matched like any other. `component_id` is null only if no member has an ID.
    """
    texts = repartition_if_few_splits(docs.select("doc_id", "text"))
    fingerprints = materialize(with_fingerprint(texts, shingle_words).drop("text"))
    components = _find_fingerprint_components(
        fingerprints.withColumnRenamed("doc_id", "rank"), max_distance
    )
    labelled = join_lookup(fingerprints, components, ["fingerprint"], ["doc_id"])
    return labelled.selectExpr("doc_id", "fingerprint", "component AS component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicate_groups` group, choosing the smallest ID with nulls last.

    Ties are broken by a digest of the text. Among rows with the same ID and text, an arbitrary one is kept.
    """
    row_key = row_digest("doc_id", "text")
    ranked = repartition_if_few_splits(
        docs.select("text", id_sort_key("doc_id", row_key).alias("rank"))
    )
    components = _find_fingerprint_components(
        with_fingerprint(ranked, shingle_words), max_distance
    )
    canonical_keys = components.selectExpr("component.tie AS identity").distinct()
    distinct_rows = docs.select(
        row_key.alias("identity"), F.struct("*").alias("row")
    ).dropDuplicates(["identity"])
    return distinct_rows.join(canonical_keys, "identity", "left_semi").select("row.*")
