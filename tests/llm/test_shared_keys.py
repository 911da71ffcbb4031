"""Tests for shared key detection against in-memory key counts."""

import random
from collections import Counter

from loanloom.llm.shared_keys import find_shared_key_positions
from loanloom.runtime import materialize, create_small_table


def test_finds_shared_keys_within_and_across_batches(spark):
    rng = random.Random(1)
    key_pool = [rng.randrange(-(2**63), 2**63) for _ in range(30_000)]
    rows = [
        (n << 33, sorted({*rng.sample(key_pool, n % 7), *[0] * (n % 2)}))
        for n in range(7000)
    ]
    key_counts = Counter(key for _, keys in rows for key in keys)
    expected = {
        text_no: [pos for pos, key in enumerate(keys) if key_counts[key] > 1]
        for text_no, keys in rows
    }
    df = materialize(
        create_small_table(
            spark, rows, "text_no bigint, keys array<bigint>"
        ).repartition(3)
    )
    actual = {
        text_no: sorted(positions)
        for text_no, positions in find_shared_key_positions(df).collect()
    }
    assert actual == {
        text_no: positions for text_no, positions in expected.items() if positions
    }
