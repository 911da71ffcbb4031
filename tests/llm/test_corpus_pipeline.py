"""End-to-end tests that each pipeline stage is applied and clean documents are preserved."""

import pyarrow as pa
import pyarrow.parquet as pq
import sentencepiece

import corpus_pipeline
from loanloom.llm.jobs import PIECE_MODEL
from loanloom.llm.tokenizer_files import tokenizer_path
from tests.llm.corpus import documents, replace_words, generate_text
from tests.support import add_rows

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars bigint"
BENCHMARK_TEXT = generate_text(500, 20)


def create_data_dir(spark, folder, texts):
    rows = [
        (doc_id, text, None if doc_id == 103 else "xx", "source", len(text or ""))
        for doc_id, text in texts
    ]
    add_rows(folder, "benchmark", pa.table({"item_id": [1], "text": [BENCHMARK_TEXT]}))
    return add_rows(
        folder, "documents", documents(spark, rows, EXTRA_COLUMNS_DDL).toArrow()
    )


def test_each_stage_filters_or_masks_expected_documents(spark, tmp_path):
    clean_docs = {
        doc_id: generate_text(doc_id, 20_000 if doc_id == 0 else 150)
        for doc_id in range(40)
    } | {None: generate_text(50, 150)}
    dirty_docs = {
        101: None,
        102: "",
        103: generate_text(1, 150, "ко ла ми ну ст вы"),
        104: replace_words(clean_docs[0], 0),
        105: clean_docs[1].upper(),
    }
    # This password is a dummy test value.
    dirty_docs |= {
        106: f"{generate_text(106, 150)} {BENCHMARK_TEXT}",
        107: f"{generate_text(107, 150)} password = k3Jx9Qm2Lp",
    }
    data_dir = create_data_dir(
        spark, tmp_path, [*clean_docs.items(), (2, clean_docs[2]), *dirty_docs.items()]
    )
    result = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")).collect()

    tables = [pq.read_table(tmp_path / "documents.parquet")]
    tables += [
        pq.read_table(tmp_path / "out" / name) for name, _ in corpus_pipeline.STAGES
    ]
    ids_by_stage = [set(table["doc_id"].to_pylist()) for table in tables]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [{101, 102, 103}, {104, 105}, {106}, set(), set()]
    assert all(table.column_names == tables[0].column_names for table in tables[:-1])

    tokenizer = sentencepiece.SentencePieceProcessor(tokenizer_path(PIECE_MODEL))
    expected = clean_docs | {107: f"{generate_text(107, 150)} password = <SECRET>"}
    assert {row.doc_id: tokenizer.decode(row.piece_ids) for row in result} == expected
    assert len(result) == len(expected)
    assert all(
        row.round_trip and row.n_chars == len(expected[row.doc_id]) for row in result
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, create_data_dir(spark, tmp_path, [])).count() == 0
