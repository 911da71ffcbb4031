"""Tests for the masked language model: gradients, probabilities and held-out text scoring."""

import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from loanloom.llm.jobs import pseudo_likelihoods
from loanloom.llm.masked_lm import Training, fit_masked_model, score_documents
from loanloom.llm.vocabulary import Vocabulary, token_frequencies
from loanloom.llm.window_network import WindowNetwork
from tests.llm.corpus import documents, generate_text
from tests.support import collect_sorted_rows

WORDS = [f"w{i:02}" for i in range(20)]
TRAINING_CONFIG = Training(classes=16, embedded_tokens=20, epochs=2, slices=1)
STREAM = np.array([0, 3, 1, 4, 1, 2, 0, 3])
CLASSES = np.array([2, 0, 1, 1])


def counting(seed):
    """Generate text that cycles through WORDS in a fixed order."""
    return " ".join(
        WORDS[(seed + offset) % len(WORDS)] for offset in range(30 + seed % 40)
    )


def build_small_network():
    return WindowNetwork(
        *(
            param.astype(float)
            for param in WindowNetwork.untrained(5, np.ones(3) / 3, 2, 3, 4)
        )
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [*map(counting, range(300)), "rare rare rare once"]
    return fit_masked_model(documents(spark, enumerate(texts)), TRAINING_CONFIG)


def test_gradients_match_finite_differences():
    network = build_small_network()
    weights = np.array([1.0, 0.0, 1.0, 1.0])
    baseline = network.log_probabilities(STREAM, CLASSES) @ weights
    for param, gradient in zip(network, network.gradients(STREAM, CLASSES, weights)):
        for idx in np.ndindex(param.shape):
            param[idx] += 1e-6
            numerical_gradient = (
                baseline - network.log_probabilities(STREAM, CLASSES) @ weights
            ) / 1e-6
            param[idx] -= 1e-6
            assert gradient[idx] == pytest.approx(numerical_gradient, abs=1e-4)


def test_prediction_uses_bidirectional_context_and_ignores_masked_token():
    network = build_small_network()

    def predict_probs(changed_idx):
        window = np.where(np.arange(5) == changed_idx, 2, STREAM[:5])
        return np.exp(
            [
                network.log_probabilities(window, np.array([class_id]))[0]
                for class_id in range(3)
            ]
        )

    assert predict_probs(None).sum() == pytest.approx(1)
    assert [
        np.array_equal(predict_probs(idx), predict_probs(None)) for idx in range(5)
    ] == [False, False, True, False, False]


def test_token_frequencies_count_every_token(spark):
    texts = ["Éa, ÉA!! x1", "", "end", "start\tof\nit. ", " ", generate_text(1, 50_000)]
    expected = Counter(
        token for text in texts for token in re.findall(r"\w+|[^\w\s]+", text.lower())
    )
    assert (
        dict(token_frequencies(documents(spark, enumerate([*texts, None]))).collect())
        == expected
    )


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark, model):
    words = (counting(7).split()[:20] * 9)[3:]
    docs_df = documents(
        spark,
        enumerate(
            [" ".join(words), " ".join(random.Random(1).sample(words, len(words)))]
        ),
    )
    ordered_ppl, shuffled_ppl = (
        row.pseudo_perplexity
        for row in sorted(score_documents(docs_df, model).collect())
    )
    assert ordered_ppl < 2.5 and shuffled_ppl > 20


def test_scores_are_independent_of_adjacent_rows_and_count_lookup_strategy(
    spark, model
):
    text = "w01 rare once unseen"
    rows = [
        (None, text),
        (1, None),
        (2, " "),
        *[(3, text)] * 2,
        (4, "w05 rare " * 9000),
    ]
    small_vocab_model = replace(
        model,
        vocabulary=Vocabulary.of(
            model.counts, TRAINING_CONFIG.classes, TRAINING_CONFIG.embedded_tokens, 20
        ),
    )
    lookup_scores, join_scores = (
        collect_sorted_rows(score_documents(documents(spark, rows), variant))
        for variant in (model, small_vocab_model)
    )
    np.testing.assert_allclose(
        np.array(join_scores, float), np.array(lookup_scores, float), rtol=1e-5
    )
    assert lookup_scores[1:3] == [(1, 0, 0.0, None), (2, 0, 0.0, None)]
    assert (
        lookup_scores[0][1:] == pytest.approx(lookup_scores[3][1:], rel=1e-5)
        and lookup_scores[-1][1] == 18_000
    )


def test_empty_corpus_returns_no_scores(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert pseudo_likelihoods(spark, str(tmp_path)).count() == 0
