"""Tests for the grid order similarity join against brute-force pairwise comparison."""

import numpy as np

from loanloom.llm.embedding_dedup import find_embedding_groups
from loanloom.llm.grid_order import Sequence
from loanloom.llm.jobs import embedding_duplicates
from loanloom.llm.statements import EMBEDDING_DUPLICATES
from loanloom.runtime import create_small_table
from tests.llm.corpus import run_duckdb_query, with_conflicting_columns
from tests.support import add_rows, assert_same_table, collect_sorted_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>, label int"
RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def low_dimensional_vectors(spark):
    """Build vectors, including every invalid kind. Low dimensionality puts cosines on both sides of the threshold."""
    rng = np.random.default_rng(1)
    vectors = [
        (vector, int(index % 5 == 0))
        for index, vector in enumerate(rng.normal(size=(500, 4)).tolist())
    ]
    vectors += [
        ([1.0, 2.0, 3.0, 4.0], label) for label in [0] * 40 + [1, None, None]
    ] + [([2.0, 4.0, 6.0, 8.0], 0)]
    edge_cases = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 3.0, 4.0],
        [1.0, np.nan, 3.0, 4.0],
        [np.inf] * 4,
        [1.0, 2.0],
        [3e38] * 30,
    ]
    vectors += [(vector, 0) for vector in edge_cases * 2]
    return with_conflicting_columns(
        create_small_table(
            spark, [(vec_id, *row) for vec_id, row in enumerate(vectors)], VECTOR_SCHEMA
        )
    )


def test_embedding_duplicates_matches_reference_sql(spark, tmp_path):
    table = low_dimensional_vectors(spark).toArrow()
    result = embedding_duplicates(
        spark, add_rows(tmp_path, "embeddings", table)
    ).toArrow()
    assert_same_table(result, run_duckdb_query(EMBEDDING_DUPLICATES, embeddings=table))
    assert 200 < sum(result["kept"].to_pylist()) < 450


def test_small_block_and_sample_sizes_do_not_affect_results(spark, as_if_large):
    vectors = low_dimensional_vectors(spark)
    result = find_embedding_groups(vectors, block_rows=24, sample_rows=3).select(
        *RESULT_COLUMNS
    )
    assert_same_table(
        result.toArrow(),
        run_duckdb_query(EMBEDDING_DUPLICATES, embeddings=vectors.toArrow()),
    )


def test_block_value_limit_does_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr("loanloom.llm.grid_order.BLOCK_VALUES", 400)
    vectors = low_dimensional_vectors(spark)
    result = find_embedding_groups(vectors).select(*RESULT_COLUMNS)
    assert_same_table(
        result.toArrow(),
        run_duckdb_query(EMBEDDING_DUPLICATES, embeddings=vectors.toArrow()),
    )


def test_recursive_join_prunes_distant_intervals_without_missing_pairs():
    unit_vectors = np.random.default_rng(2).normal(size=(3000, 3))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    unit_vectors = unit_vectors[np.lexsort(np.floor(unit_vectors / 0.2).T)]
    batches = list(
        Sequence(None, None, unit_vectors, unit_vectors).join(
            slice(0, 3000), slice(0, 3000), 0.98, 0.2
        )
    )
    expected = np.triu(unit_vectors @ unit_vectors.T >= 0.98, 1).nonzero()
    assert sorted(pair for batch in batches for pair in zip(*batch)) == list(
        zip(*expected)
    )
    assert len(batches) < 16 * 17 / 2 * 0.6


def test_duplicate_rows_are_linked_and_component_ids_ignore_nulls(spark):
    rows = [
        (5, [1.0, 0.0], 1),
        (5, [1.0, 0.0], 1),
        (None, [1.0, 0.1], 1),
        (None, [0.0, 1.0], 1),
        (5, [-1.0, 0.0], 1),
    ]
    assert collect_sorted_rows(
        find_embedding_groups(create_small_table(spark, rows, VECTOR_SCHEMA)).select(
            *RESULT_COLUMNS
        )
    ) == [
        (None, 0, None, True),
        (None, 2, 5, False),
        (5, 0, 5, True),
        *[(5, 2, 5, True)] * 2,
    ]


def test_empty_input_returns_no_groups(spark):
    assert (
        find_embedding_groups(create_small_table(spark, [], VECTOR_SCHEMA)).count() == 0
    )
