"""Nearest-centroid language identification with several TF-IDF centroids per language.

Each text is represented as a unit vector of hashed character 1- to 3-grams. Each language is clustered
into a few centroids, so one label can cover several scripts or registers. Short texts are far from
every centroid, so the rejection threshold is learned per language and text size.
"""

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.batches import iter_chunks
from loanloom.llm.frames import map_texts, repartition_if_few_splits, sanitize_text
from loanloom.operators.partials import reduce_partitions
from loanloom.runtime import collect_bounded, create_small_table

UNDETERMINED = "und"
MAX_LANGUAGES = 256
FEATURE_BITS = 15
_SIZE_BANDS = FEATURE_BITS + 2
_FIRST_PLANE_WITHOUT_LETTERS = 0x40000
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_KMEANS_ITERATIONS = 15
_HASH_BUCKETS_PER_BIT = 16
# A text is rejected only if its score is both an outlier and substantially below the mean for its language and size.
_REJECTION_DEVIATIONS = 4.0
_MIN_EXAMPLES_PER_BAND = 10


@cache
def _word_character_mask() -> np.ndarray:
    """Return a boolean mask of Unicode letters and marks, indexed by code point."""
    return np.array(
        [
            unicodedata.category(chr(code_point))[0] in "LM"
            for code_point in range(_FIRST_PLANE_WITHOUT_LETTERS)
        ]
    )


@dataclass(frozen=True, eq=False)
class Vectoriser:
    """Converts texts to sparse vectors, treating anything other than letters and marks as a word boundary."""

    word_characters: np.ndarray
    idf: np.ndarray

    def counts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's hashed n-gram feature indices and their counts."""
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        in_word = self.word_characters.take(code_points, mode="clip")
        symbols = code_points * in_word
        unigrams = symbols[1:-1] * _HASH_MULTIPLIER
        bigrams = (unigrams + symbols[:-2]) * _HASH_MULTIPLIER
        trigrams = (bigrams + symbols[2:]) * _HASH_MULTIPLIER
        hashes = np.concatenate(
            [ngrams[in_word[1:-1]] for ngrams in (unigrams, bigrams, trigrams)]
        )
        return np.unique(hashes >> (32 - FEATURE_BITS), return_counts=True)

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's feature indices and their L2-normalized TF-IDF weights."""
        features, counts = self.counts(text)
        weights = (1 + np.log(counts, dtype=np.float32)) * self.idf.take(features)
        return features, weights / np.sqrt(weights @ weights)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Centroids (one per column), their languages, and rejection thresholds (`floors`) per language and size band."""

    vectoriser: Vectoriser
    centroids: np.ndarray
    languages: list[str]
    floors: dict[str, np.ndarray]

    def classify(self, text: str) -> tuple[str, float, bool, int]:
        """Return the nearest language, its cosine similarity, whether the text is rejected, and its size band."""
        has_letter = any(map(str.isalpha, text))
        if not has_letter or not self.languages:
            return UNDETERMINED, 0.0, not has_letter, 0
        features, weights = self.vectoriser.vector(text)
        similarities = weights @ self.centroids.take(features, axis=0)
        language = self.languages[similarities.argmax()]
        score = min(float(similarities.max()), 1.0)
        size_band = len(features).bit_length()
        return (
            language,
            score,
            bool(score <= self.floors[language][size_band]),
            size_band,
        )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the `lang_pred`, `score` (cosine similarity), `rejected` and `size_band` columns.

    Each text is classified as a whole and rejected if its score is too low for its size band. Texts
    that are null or have no letters are labelled "und" with score 0 and rejected. A model with no
    languages labels all other texts "und" too, but does not reject them. Ties go to the first
    language alphabetically.
    """

    def classify_batch(texts: pa.StringArray) -> list:
        return list(zip(*map(model.classify, texts.to_pylist())))

    return map_texts(
        repartition_if_few_splits(docs),
        classify_batch,
        "lang_pred string, score double, rejected boolean, size_band int",
    )


def drop_rejected(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop the rows that `identify_language` rejects, leaving the rest unchanged."""
    rows = docs.select("text", F.struct("*").alias("row"))
    return identify_language(rows, model).filter("NOT rejected").select("row.*")


def _fit_vectoriser(labelled: DataFrame) -> Vectoriser:
    unweighted = Vectoriser(
        _word_character_mask(), np.ones(2**FEATURE_BITS, np.float32)
    )

    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for texts in (chunk for batch in batches for chunk in iter_chunks(batch[0])):
            features = np.concatenate(
                [unweighted.counts(text)[0] for text in texts.to_pylist()]
            )
            yield [len(texts), np.bincount(features, minlength=2**FEATURE_BITS)]

    if (
        sums := reduce_partitions(
            repartition_if_few_splits(labelled.select("text")), count_doc_frequencies
        )
    ) is None:
        return unweighted
    n_docs, doc_frequencies = sums
    return replace(
        unweighted,
        idf=(1 + np.log((1 + n_docs) / (1 + doc_frequencies))).astype(np.float32),
    )


def _sample_per_language(labelled: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` distinct texts per language, using a histogram to select the smallest hashes."""
    hashed = labelled.withColumn("lot", F.shiftrightunsigned(F.xxhash64("text"), 1))
    bucket = F.floor(F.log2(F.col("lot") + 1.0) * _HASH_BUCKETS_PER_BIT)
    histogram = (
        hashed.select("lang", "lot")
        .distinct()
        .groupBy("lang", bucket)
        .agg(F.max("lot"), F.count("*"))
    )
    running_counts, hash_cutoffs = Counter(), {}
    for language, _, max_hash, bucket_size in sorted(
        collect_bounded(histogram, MAX_LANGUAGES * 64 * _HASH_BUCKETS_PER_BIT, "lots")
    ):
        running_counts[language] += bucket_size
        if running_counts[language] <= max_rows or language not in hash_cutoffs:
            hash_cutoffs[language] = max_hash
    if len(hash_cutoffs) > MAX_LANGUAGES:
        raise ValueError(f"Expected at most {MAX_LANGUAGES} languages")
    cutoff_table = create_small_table(
        labelled.sparkSession, hash_cutoffs.items(), "lang string, last_lot bigint"
    )
    return (
        hashed.join(F.broadcast(cutoff_table), "lang")
        .filter("lot <= last_lot")
        .dropDuplicates(["lang", "lot"])
    )


def spherical_k_means(vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    """Cluster unit vectors into at most `n_clusters` unit centroids, initialized from the first vectors."""
    centroids = vectors[:n_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = (vectors @ centroids.T).argmax(axis=1)
        sums = (np.unique(assignments)[:, None] == assignments).astype(
            vectors.dtype
        ) @ vectors
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def _fit_centroids(
    sample: DataFrame, vectoriser: Vectoriser, n_clusters: int
) -> tuple[np.ndarray, list[str]]:
    def vectorise_batch(texts: pa.StringArray) -> list:
        features, weights = zip(*map(vectoriser.vector, texts.to_pylist()))
        return [[indices.astype(np.int32) for indices in features], weights]

    def cluster_language(group: pa.Table) -> pa.Table:
        _, _, features, weights = (
            column.combine_chunks() for column in group.sort_by("lot").columns
        )
        active_features, columns = np.unique(
            features.flatten().to_numpy(), return_inverse=True
        )
        vectors = np.zeros((len(group), len(active_features)), np.float32)
        vectors[features.value_parent_indices().to_numpy(), columns] = (
            weights.flatten().to_numpy()
        )
        compact_centroids = spherical_k_means(vectors, n_clusters)
        centroids = np.zeros((len(compact_centroids), 2**FEATURE_BITS), np.float32)
        centroids[:, active_features] = compact_centroids
        return pa.table(
            {
                "lang": group["lang"][: len(compact_centroids)],
                "centroid": list(centroids),
            }
        )

    vectors = map_texts(
        sample, vectorise_batch, "features array<int>, weights array<float>"
    ).filter("size(features) > 0")
    by_language = vectors.select("lang", "lot", "features", "weights").groupBy("lang")
    centroid_table = (
        by_language.applyInArrow(cluster_language, "lang string, centroid array<float>")
        .toArrow()
        .sort_by("lang")
    )
    values = centroid_table["centroid"].combine_chunks().flatten().to_numpy()
    return (
        values.reshape(-1, 2**FEATURE_BITS).T.copy(),
        centroid_table["lang"].to_pylist(),
    )


def _fit_rejection_thresholds(
    labelled: DataFrame, model: LanguageModel, acceptance_ratio: float
) -> dict[str, np.ndarray]:
    """Fit a rejection threshold for each language and size band.

    A band with too few examples inherits the threshold of the next smaller band. Below the smallest band with
    enough examples, the threshold scales with the square root of the feature count, as cosine similarity does.
    """
    correct_predictions = identify_language(labelled, model).filter(
        "lang = lang_pred AND NOT rejected"
    )
    threshold = F.least(
        F.avg("score") * acceptance_ratio,
        F.avg("score") - _REJECTION_DEVIATIONS * F.stddev_pop("score"),
    )
    band_stats = correct_predictions.groupBy("lang", "size_band").agg(
        F.round(threshold, 6).alias("floor"), F.count("*").alias("peers")
    )
    thresholds = {}
    for row in sorted(
        collect_bounded(
            band_stats.filter(F.col("peers") >= _MIN_EXAMPLES_PER_BAND),
            MAX_LANGUAGES * _SIZE_BANDS,
            "bands",
        )
    ):
        extrapolated = row.floor * 2 ** ((np.arange(_SIZE_BANDS) - row.size_band) / 2)
        thresholds.setdefault(row.lang, extrapolated)[row.size_band :] = row.floor
    return model.floors | {
        language: band_thresholds.clip(0)
        for language, band_thresholds in thresholds.items()
    }


def fit_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    max_rows_per_language: int = 1000,
    acceptance_ratio: float = 0.6,
) -> LanguageModel:
    """Fit a model on the rows that have both `text` and `lang`, for at most `MAX_LANGUAGES` languages.

    Document frequencies and rejection thresholds use all of those rows. Centroids are fitted on
    a hash sample of at most `max_rows_per_language` distinct, untruncated texts. A text is never
    rejected if its score exceeds `acceptance_ratio` times the mean for its language and size.
    """
    valid_docs = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    labelled = valid_docs.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    vectoriser = _fit_vectoriser(labelled)
    centroids, languages = _fit_centroids(
        _sample_per_language(labelled, max_rows_per_language),
        vectoriser,
        centroids_per_language,
    )
    uncalibrated = LanguageModel(
        vectoriser,
        centroids,
        languages,
        dict.fromkeys(languages, np.zeros(_SIZE_BANDS)),
    )
    return replace(
        uncalibrated,
        floors=_fit_rejection_thresholds(labelled, uncalibrated, acceptance_ratio),
    )
