"""Score documents by pseudo-log-likelihood (Salazar et al. 2020) under a masked language model.

P(token | context) = P(class | context) * P(token | class), where the context is bidirectional. The
first factor comes from a `WindowNetwork`. The second is token count / (class total + 1), where the
extra count reserves probability mass for unseen tokens. Counts cover every token in the corpus and
remain in a DataFrame: those of frequent tokens are shipped to tasks, and the rest are joined.

Training uses local updates with parameter averaging: in each of a few passes, every task trains the
current network on its partition of one corpus slice, and the results are averaged, weighted by token count.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.batches import iter_chunks, segment_sums
from loanloom.llm.frames import map_texts, repartition_if_few_splits
from loanloom.llm.vocabulary import Vocabulary, token_frequencies, tokenise
from loanloom.llm.window_network import Adam, WindowNetwork
from loanloom.operators.partials import reduce_partitions
from loanloom.runtime import keeps_only_result, materialize

_MIN_STRETCH, _MAX_STRETCH = 256, 4096
_MIN_STEPS_PER_CHUNK = 64
_ENCODING_CHUNK_BYTES = 8 << 20
_ENCODED_SCHEMA = (
    "n_tokens bigint, inputs binary, count_part double, rare_tokens array<string>"
)


@dataclass(frozen=True)
class Training:
    """Model and training hyperparameters. Each epoch reads every token once, over `slices` passes."""

    radius: int = 2
    width: int = 16
    hidden: int = 32
    classes: int = 64
    embedded_tokens: int = 2048
    carried_tokens: int = 200_000
    epochs: int = 1
    slices: int = 3
    learning_rate: float = 0.01


@dataclass(frozen=True, eq=False)
class MaskedModel:
    """A trained network with its vocabulary, the full token `counts` table, and the encoded `corpus`."""

    network: WindowNetwork
    vocabulary: Vocabulary
    counts: DataFrame
    corpus: DataFrame


class _Stream(NamedTuple):
    """Concatenated token IDs, with `radius` padding tokens around each text so that no window spans two texts."""

    inputs: np.ndarray
    classes: np.ndarray
    is_token: np.ndarray
    radius: int

    @classmethod
    def of(
        cls, texts: pa.BinaryArray, vocabulary: Vocabulary, radius: int
    ) -> "_Stream":
        padding = np.full(radius, vocabulary.edge, vocabulary.input_type).tobytes()
        input_ids = np.frombuffer(
            padding.join([b"", *texts.to_pylist(), b""]), vocabulary.input_type
        ).astype(np.intp)
        return cls(
            input_ids,
            vocabulary.class_of_input().take(input_ids),
            input_ids != vocabulary.edge,
            radius,
        )

    def stretches(self, batch_size: int) -> list[tuple[slice, slice]]:
        """Split the stream into minibatches that cover all tokens, as (context, target) slice pairs."""
        stop = len(self.inputs) - self.radius
        bounds = (
            (start, min(start + batch_size, stop))
            for start in range(self.radius, stop, batch_size)
        )
        return [
            (slice(start - self.radius, end + self.radius), slice(start, end))
            for start, end in bounds
        ]


def _encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenise once for all later passes. `count_part` sums log P(token | class), excluding rare tokens' log counts."""

    def encode_batch(texts: pa.StringArray) -> list:
        tokens, token_indices, offsets = tokenise(texts)
        input_ids, counts = vocabulary.describe(tokens)
        probabilities = np.maximum(counts, 1) / (
            vocabulary.class_totals[vocabulary.class_of_input()[input_ids]] + 1
        )
        rare_positions = np.flatnonzero((counts == 0).take(token_indices))
        return [
            np.diff(offsets),
            [
                text_ids.tobytes()
                for text_ids in np.split(input_ids.take(token_indices), offsets[1:-1])
            ],
            segment_sums(np.log(probabilities).take(token_indices), offsets),
            pa.ListArray.from_arrays(
                rare_positions.searchsorted(offsets).astype(np.int32),
                tokens.take(token_indices[rare_positions]),
            ),
        ]

    encoded = map_texts(
        repartition_if_few_splits(docs.select("doc_id", "text")),
        encode_batch,
        _ENCODED_SCHEMA,
        _ENCODING_CHUNK_BYTES,
    )
    return materialize(
        encoded.drop("text").withColumn("row_no", F.monotonically_increasing_id())
    )


def _iter_streams(
    texts: pa.Array, vocabulary: Vocabulary, radius: int
) -> Iterator[_Stream]:
    return (
        _Stream.of(chunk, vocabulary, radius)
        for chunk in iter_chunks(texts, kind=pa.binary())
    )


def _train_partition(
    batches: Iterator[pa.RecordBatch],
    network: WindowNetwork,
    vocabulary: Vocabulary,
    learning_rate: float,
) -> Iterator[list]:
    """Train on one partition and yield its token count followed by the parameters multiplied by that count."""
    optimizer, rng, n_tokens = Adam(network, learning_rate), np.random.default_rng(0), 0
    for stream in (
        stream
        for batch in batches
        for stream in _iter_streams(batch["inputs"], vocabulary, network.radius)
    ):
        minibatches = stream.stretches(
            min(
                max(len(stream.inputs) // _MIN_STEPS_PER_CHUNK, _MIN_STRETCH),
                _MAX_STRETCH,
            )
        )
        rng.shuffle(minibatches)
        for context, target in minibatches:
            optimizer.step(
                stream.inputs[context],
                stream.classes[target],
                stream.is_token[target].astype(np.float32),
            )
        n_tokens += int(stream.is_token.sum())
    if n_tokens:
        yield [n_tokens, *(param * n_tokens for param in optimizer.network)]


def fit_masked_model(docs: DataFrame, training: Training = Training()) -> MaskedModel:
    """Count tokens and train on the full corpus. If there are no tokens, the network is left untrained.

    The weights vary slightly with how the input is partitioned.
    """
    counts = materialize(token_frequencies(docs))
    vocabulary = Vocabulary.of(
        counts, training.classes, training.embedded_tokens, training.carried_tokens
    )
    corpus = _encode(docs, vocabulary)
    priors = (vocabulary.class_totals + 1) / (vocabulary.class_totals + 1).sum()
    network = WindowNetwork.untrained(
        vocabulary.edge + 1, priors, training.radius, training.width, training.hidden
    )
    for pass_no in range(training.epochs * training.slices):
        corpus_slice = corpus.filter(
            F.pmod(F.xxhash64("row_no"), F.lit(training.slices))
            == pass_no % training.slices
        )
        train = partial(
            _train_partition,
            network=network,
            vocabulary=vocabulary,
            learning_rate=training.learning_rate,
        )
        if sums := reduce_partitions(corpus_slice.select("inputs"), train):
            network = WindowNetwork(
                *(weighted_sum / sums[0] for weighted_sum in sums[1:])
            )
    return MaskedModel(network, vocabulary, counts, corpus)


def _with_class_log_likelihood(
    encoded: DataFrame, network: WindowNetwork, vocabulary: Vocabulary
) -> DataFrame:
    """Add `class_part`, the sum of log P(class | context) over each text."""

    def score_tokens(stream: _Stream) -> np.ndarray:
        scores = np.zeros(len(stream.inputs))
        for context, target in stream.stretches(_MAX_STRETCH):
            scores[target] = network.log_probabilities(
                stream.inputs[context], stream.classes[target]
            )
        return scores * stream.is_token

    def score_texts(texts: pa.Array) -> pa.Array:
        sums = []
        for stream in _iter_streams(texts, vocabulary, network.radius):
            sums += segment_sums(
                score_tokens(stream),
                np.flatnonzero(~stream.is_token)[:: network.radius],
            )
        return pa.array(sums, pa.float64())

    return encoded.select(
        "*",
        F.explode(F.array(F.arrow_udf(score_texts, "double")("inputs"))).alias(
            "class_part"
        ),
    )


def _score_encoded(encoded: DataFrame, model: MaskedModel) -> DataFrame:
    rare_tokens = encoded.select("row_no", F.explode("rare_tokens").alias("token"))
    rare_counts = rare_tokens.join(model.counts.filter("count > 1"), "token")
    # Sum as decimals so the result does not depend on aggregation order.
    rare_terms = rare_counts.groupBy("row_no").agg(
        F.sum(F.ln("count").cast("decimal(8, 6)")).alias("rare_part")
    )
    total = "class_part + count_part + nvl(double(rare_part), 0)"
    score_terms = _with_class_log_likelihood(
        encoded, model.network, model.vocabulary
    ).join(rare_terms, "row_no", "left")
    return score_terms.selectExpr(
        "doc_id",
        "n_tokens",
        f"{total} AS log_likelihood",
        f"exp(try_divide({total}, -n_tokens)) AS pseudo_perplexity",
    )


@keeps_only_result
def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `log_likelihood` and `pseudo_perplexity` for the full text of each row.

    `log_likelihood` sums the natural log of each token's probability given its context. Null texts and texts
    without tokens get a log-likelihood of 0 and a null perplexity. Unseen tokens are given a count of 1.
    """
    return _score_encoded(_encode(docs, model.vocabulary), model)


@keeps_only_result
def train_and_score(docs: DataFrame, training: Training = Training()) -> DataFrame:
    """Train on `docs` and score them as in `score_documents`, reusing the encoded corpus to avoid tokenising twice."""
    model = fit_masked_model(docs, training)
    return _score_encoded(model.corpus, model)
