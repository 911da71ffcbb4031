"""Tests for language identification: held-out accuracy, and the rejection rule on synthetic languages."""

import zlib

import pytest

from loanloom.llm.jobs import language_predictions
from loanloom.llm.language import drop_rejected, fit_language_model, identify_language
from tests.llm.corpus import documents, generate_text
from tests.support import collect_sorted_rows, read_sample_table

SYLLABLES = {
    "aa": "ba de fi go ku la me",
    "bb": "sch ung ein tz ach ver",
    "bb in another script": "ко ла ми ну ст вы",
}
UNKNOWN = "qy xz wy jq yx ba"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_text(doc_id, 80, syllables), name[:2])
        for doc_id in range(60)
        for name, syllables in SYLLABLES.items()
    ]
    rows += [
        (1, None, "aa"),
        (2, "123", "digits"),
        (3, generate_text(1, 80, UNKNOWN), None),
        rows[0],
        rows[0],
    ]
    return fit_language_model(
        documents(spark, rows, ", lang string"), max_rows_per_language=30
    )


def test_predicts_language_of_held_out_documents(spark, data_dir):
    true_labels = dict(
        zip(
            *read_sample_table("documents")
            .select(["doc_id", "lang"])
            .to_pydict()
            .values()
        )
    )
    rows = language_predictions(spark, data_dir).collect()
    held_out = [row for row in rows if row.held_out]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out
    ) >= 0.97 * len(held_out)
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)
    assert sum(row.rejected for row in rows) <= 1


def test_supports_two_scripts_per_label_and_rejects_unknown_languages(spark, model):
    texts = [
        *(generate_text(99, 80, syllables) for syllables in SYLLABLES.values()),
        generate_text(99, 80, UNKNOWN),
        "漢字" * 40,
    ]
    predictions = collect_sorted_rows(
        identify_language(documents(spark, enumerate(texts)), model).select(
            "doc_id", "lang_pred", "score"
        )
    )
    assert [language for _, language, _ in predictions[:3]] == ["aa", "bb", "bb"]
    assert all(score > 0.9 for *_, score in predictions[:3])
    assert (
        {language for _, language, _ in predictions}
        == set(model.languages)
        == {"aa", "bb"}
    )
    assert [
        row[0]
        for row in collect_sorted_rows(
            drop_rejected(documents(spark, enumerate(texts)), model)
        )
    ] == [0, 1, 2]


def test_handles_edge_cases_and_classifies_without_truncation(spark, model):
    mixed_language_text = (
        generate_text(1, 300, "ba de")
        + " "
        + generate_text(2, 100_000, SYLLABLES["bb"])
    )
    rows = [
        (0, None, 7),
        (1, "", 7),
        (2, "12 ?! ́", 7),
        (3, "Bade", 7),
        (3, "Bade", 7),
        (None, mixed_language_text, 7),
    ]
    predictions = identify_language(documents(spark, rows, ", score int"), model)
    assert collect_sorted_rows(
        predictions.selectExpr("doc_id", "lang_pred", "score > 0", "rejected")
    ) == [
        (None, "bb", True, False),
        *((doc_id, "und", False, True) for doc_id in range(3)),
        *[(3, "aa", True, False)] * 2,
    ]


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    empty_docs = documents(spark, [], ", lang string")
    model = fit_language_model(empty_docs)
    assert identify_language(empty_docs, model).count() == 0
    assert model.classify("some text")[:3] == ("und", 0.0, False)
