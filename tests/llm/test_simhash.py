"""Tests for SimHash fingerprints and the vantage-point join against brute-force references."""

import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from loanloom.llm.jobs import simhash_groups
from loanloom.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from loanloom.llm.vantage import find_pairs_within_radius, hamming_join
from loanloom.runtime import create_small_table
from tests.llm.corpus import (
    reference_connected_components,
    documents,
    replace_words,
    generate_text,
)
from tests.support import collect_sorted_rows

LONG_TEXT = generate_text(1, 20_000)
ROWS = [
    *enumerate(
        [
            None,
            "",
            " \t\n",
            "one",
            "Two words",
            "two  WORDS",
            "É é",
            "é é",
            LONG_TEXT,
            replace_words(LONG_TEXT, 7),
        ]
    ),
    *((20 + i, replace_words(generate_text(2, 600), i * 9)) for i in range(40)),
    *((100 + i, generate_text(i, 30)) for i in range(20)),
    *[
        (200, "a repeated row"),
        (200, "a repeated row"),
        (200, "the same id again"),
        (None, "one"),
        (None, "no id"),
    ],
]


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1))
        if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def clustered_points():
    rng = np.random.default_rng(3)
    centers = rng.integers(0, 2**64, 700, np.uint64)
    points = np.concatenate([centers.repeat(3), centers[:1].repeat(1200)])
    for _ in range(3):
        points ^= rng.integers(0, 2, len(points), np.uint64) << rng.integers(
            0, 64, len(points), np.uint64
        )
    return np.unique(points)


def brute_force_pairs(points, radius):
    signed = points.view(np.int64)
    pair_mask = (np.bitwise_count(points[:, None] ^ points) <= radius) & (
        signed[:, None] > signed
    )
    return {(signed[i], signed[j]) for i, j in zip(*np.nonzero(pair_mask))}


@given(st.text("aAbÉİ \t\n\x0b\x1c 😀", max_size=30))
def test_simhash_matches_reference(text):
    assert simhash(text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 5])
def test_local_vantage_point_tree_matches_brute_force(radius):
    points = clustered_points()
    actual = {
        (max(pair), min(pair))
        for batch in find_pairs_within_radius(points, radius)
        for pair in zip(*batch)
    }
    assert actual == brute_force_pairs(points, radius)


def test_hamming_join_finds_all_pairs_with_overlapping_shards_and_oversized_cluster(
    spark,
):
    points = clustered_points()
    nodes_df = create_small_table(spark, zip(points.view(np.int64)), "node bigint")
    assert collect_sorted_rows(hamming_join(nodes_df, 2, max_shard_rows=200)) == sorted(
        brute_force_pairs(points, 2)
    )


def test_groups_match_brute_force_on_edge_case_rows(spark, tmp_path, as_if_large):
    fingerprints = [reference_simhash(text) for _, text in ROWS]
    groups = reference_connected_components(
        fingerprints,
        ((a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 2),
    )
    member_ids = [
        [
            i
            for (i, _), other_fp in zip(ROWS, fingerprints)
            if other_fp in groups[fp] and i is not None
        ]
        for fp in fingerprints
    ]
    expected = [
        (i, f"{fp:016x}", min(ids, default=None))
        for (i, _), fp, ids in zip(ROWS, fingerprints, member_ids)
    ]
    documents(spark, ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(
        collect_sorted_rows(simhash_groups(spark, str(tmp_path))), key=str
    ) == sorted(expected, key=str)
    assert max(map(len, groups.values())) > 10


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs_df = documents(spark, ROWS[:10] + ROWS[-5:])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [row[0] for row in collect_sorted_rows(deduped_df)] == [
        None,
        0,
        3,
        4,
        6,
        7,
        8,
        200,
        200,
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
