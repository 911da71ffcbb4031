"""Tests for phrase and proximity search against brute force, and decontamination against reference SQL."""

import random

import pytest

from loanloom.llm.decontamination import drop_contaminated, find_contamination
from loanloom.llm.frames import digest, sanitize_text
from loanloom.llm.jobs import benchmark_overlap
from loanloom.llm.positional_index import PositionalIndex
from loanloom.llm.statements import BENCHMARK_OVERLAP
from loanloom.runtime import create_small_table
from tests.llm.corpus import documents, replace_words, generate_text, run_duckdb_query
from tests.support import (
    add_rows,
    assert_same_table,
    collect_sorted_rows,
    read_sample_table,
)

BENCHMARK_TEXT = generate_text(1, 25)
BENCHMARK_SCHEMA = "item_id bigint, text string"
TEXTS = [
    random.Random(seed).choices("abcdef", [9, 5, 3, 2, 1, 1], k=seed * 5)
    for seed in range(12)
]
QUERIES = [
    list(terms) for terms in ("f", "aa", "ab", "aba", "aaaa", "cab", "def", "abz", "")
]


@pytest.fixture(scope="module")
def search(spark, tmp_path_factory):
    docs = documents(spark, enumerate(map(" ".join, TEXTS)))
    index_dir = str(tmp_path_factory.mktemp("index"))
    PositionalIndex.build(docs.union(docs), folder=index_dir)
    queries = create_small_table(
        spark, enumerate(QUERIES), "query int, terms array<string>"
    )
    doc_id_lookup = docs.select("doc_id", digest(sanitize_text()).alias("text_key"))

    def run_search(method, *args):
        matches = method(PositionalIndex.open(spark, index_dir), queries, *args)
        return collect_sorted_rows(
            matches.join(doc_id_lookup, "text_key").select(
                "query", "doc_id", "start", "end"
            )
        )

    return run_search


def places():
    return (
        (query_id, terms, doc_id, words, start)
        for query_id, terms in enumerate(QUERIES)
        for doc_id, words in enumerate(TEXTS)
        for start in range(len(words))
        if words[start] in terms
    )


def test_persisted_index_returns_each_phrase_match_once(search):
    expected = [
        (query_id, doc_id, start, start + len(terms))
        for query_id, terms, doc_id, words, start in places()
        if words[start : start + len(terms)] == terms
    ]
    assert search(PositionalIndex.phrase_matches) == expected


def test_proximity_matches_are_shortest_spans_containing_all_terms(search):
    expected = [
        (query_id, doc_id, start, 1 + max(words.index(term, start) for term in terms))
        for query_id, terms, doc_id, words, start in places()
        if set(terms) <= set(words[start : start + 5])
    ]
    assert search(PositionalIndex.proximity_matches, 5) == expected


@pytest.mark.parametrize("is_large", [False, True])
def test_benchmark_overlap_matches_reference_sql(spark, tmp_path, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    items = [
        (100, BENCHMARK_TEXT),
        (99, BENCHMARK_TEXT),
        (99, BENCHMARK_TEXT),
        (101, "Éclair 42"),
        (102, None),
        (103, "?!"),
        (104, "ha " * 12),
    ]
    texts = [
        None,
        "",
        BENCHMARK_TEXT.upper(),
        replace_words(BENCHMARK_TEXT, 12),
        replace_words(BENCHMARK_TEXT, 9, 19),
        BENCHMARK_TEXT.replace(" ", "_\n"),
        "éclair 42",
    ]
    texts += [
        "ÉCLAIR, 42!",
        "ha " * 30,
        f"{generate_text(2, 5000)} {BENCHMARK_TEXT} and {BENCHMARK_TEXT}",
    ]
    docs = read_sample_table("documents").select(["doc_id", "text"]).to_pylist()
    items += map(dict.values, read_sample_table("benchmark").to_pylist())
    tables = {
        "documents": documents(
            spark, [*map(dict.values, docs), *enumerate(texts, 1000)]
        ).toArrow(),
        "benchmark": create_small_table(spark, items, BENCHMARK_SCHEMA).toArrow(),
    }
    for name, table in tables.items():
        add_rows(tmp_path, name, table)
    result = benchmark_overlap(spark, str(tmp_path)).toArrow()
    assert_same_table(result, run_duckdb_query(BENCHMARK_OVERLAP, **tables))
    assert sum(result["contaminated"].to_pylist()) > 6


def test_preserves_duplicate_rows_and_null_ids(spark):
    docs = documents(
        spark,
        [
            (1, BENCHMARK_TEXT),
            (1, BENCHMARK_TEXT),
            (1, "clean"),
            (None, f"x {BENCHMARK_TEXT}"),
        ],
    )
    result = find_contamination(
        docs, create_small_table(spark, [(None, BENCHMARK_TEXT)], BENCHMARK_SCHEMA)
    )
    assert collect_sorted_rows(
        result.select(
            "doc_id", "n_words", "n_hit", "hit_spans.start", "item_ids", "contaminated"
        )
    ) == [
        (None, 26, 25, [1], [], True),
        (1, 1, 0, [], [], False),
        *[(1, 25, 25, [0], [], True)] * 2,
    ]


def test_slack_detects_benchmark_item_with_inserted_words(spark):
    words = BENCHMARK_TEXT.split()[:10]
    docs = documents(
        spark,
        [(1, " ".join([*words[:5], "well", *words[5:]])), (2, " well ".join(words))],
    )
    clean_docs = drop_contaminated(
        docs,
        create_small_table(spark, [(1, BENCHMARK_TEXT)], BENCHMARK_SCHEMA),
        slack=2,
    )
    assert collect_sorted_rows(clean_docs) == collect_sorted_rows(
        docs.filter("doc_id = 2")
    )


def test_empty_inputs_return_no_rows(spark):
    assert (
        find_contamination(
            documents(spark, []), create_small_table(spark, [], BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
