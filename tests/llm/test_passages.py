"""Tests for substring deduplication against a brute-force comparison of all paragraphs and windows."""

import random
import re
from itertools import combinations, count, groupby

import pytest

from loanloom.llm.jaccard import find_jaccard_edges
from loanloom.llm.jobs import passage_dedup
from loanloom.llm.passage_sketch import tune_bands
from loanloom.llm.passages import remove_repeats
from loanloom.runtime import create_small_table
from tests.llm.corpus import (
    reference_connected_components,
    documents,
    replace_words,
    generate_text,
)
from tests.support import collect_sorted_rows

PASSAGE = generate_text(1, 50)
PARAGRAPH = generate_text(2, 140)


def is_similar(left, right):
    return len(left & right) / len(left | right) >= 0.8


def reference_paragraphs(text):
    """Yield the word positions of each line and of each group of consecutive short lines."""
    positions = count()
    lines = [
        [next(positions) for _ in line.split()]
        for line in text.split("\n")
        if line.strip()
    ]
    yield from lines
    for run in (
        run for is_short, run in groupby(lines, lambda line: len(line) < 50) if is_short
    ):
        groups, pending = [], []
        for line in run:
            if len(pending := pending + line) >= 50:
                groups, pending = [*groups, pending], []
        if groups:
            yield from [*groups[:-1], groups[-1] + pending]


def reference_dedup(texts):
    """Remove passages that duplicate or nearly duplicate an earlier text, by brute force."""
    matched = [set() for _ in texts]
    first_doc_by_window = {}
    paragraphs = []
    for doc_id, text in enumerate(texts):
        words = text.lower().split()
        for start in range(len(words) - 49):
            if (
                first_doc_by_window.setdefault(
                    " ".join(words[start : start + 50]), doc_id
                )
                < doc_id
            ):
                matched[doc_id].update(range(start, start + 50))
        for positions in reference_paragraphs(text):
            tokens = tuple(words[pos] for pos in positions)
            shingles = frozenset(
                tokens[start : start + 5] for start in range(max(len(tokens) - 4, 1))
            )
            paragraphs.append((doc_id, tuple(positions), shingles))
    components = reference_connected_components(
        paragraphs,
        ((a, b) for a, b in combinations(paragraphs, 2) if is_similar(a[2], b[2])),
    )
    for (doc_id, positions, _), component in components.items():
        if min(member[0] for member in component) < doc_id:
            matched[doc_id].update(positions)
    return list(map(without_long_runs, texts, matched))


def without_long_runs(text, matched):
    words = list(re.finditer(r"\S+", text))
    mask = "".join("x" if pos in matched else " " for pos in range(len(words)))
    for run in reversed(list(re.finditer("x{50,}", mask))):
        text = text[: words[run.start()].start()] + text[words[run.end() - 1].end() :]
    return text


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.999), (0.5, 0.9), (1.0, 0.99)]
)
def test_tuned_bands_meet_target_recall(threshold, recall):
    bands, rows = tune_bands(threshold, recall, 96)
    assert bands * rows <= 96 and 1 - (1 - threshold**rows) ** bands >= recall


def test_multi_block_bucket_components_match_brute_force(spark):
    rng = random.Random(1)
    shingle_sets = [frozenset(rng.sample(range(22), 20)) for _ in range(60)]
    shingle_sets += [
        frozenset(range(100 * (n // 2 + 1) + n % 2, 100 * (n // 2 + 1) + 5))
        for n in range(30)
    ]
    shingle_sets += [frozenset(range(start, start + 20)) for start in (3, 5, 7, 12)]
    rows = [(node, [7], sorted(shingles)) for node, shingles in enumerate(shingle_sets)]
    df = create_small_table(
        spark, rows, "node bigint, bands array<bigint>, shingles array<bigint>"
    )
    nodes = range(len(shingle_sets))
    expected = reference_connected_components(
        nodes,
        (
            (a, b)
            for a, b in combinations(nodes, 2)
            if is_similar(shingle_sets[a], shingle_sets[b])
        ),
    )
    assert (
        reference_connected_components(
            nodes, find_jaccard_edges(df, 0.8, block_members=8).collect()
        )
        == expected
    )


def test_passage_dedup_matches_brute_force(spark, tmp_path, as_if_large):
    texts = [
        f"{generate_text(3, 90)} {PASSAGE} {generate_text(4, 90)}\n{PARAGRAPH}",
        f"é😀 {generate_text(5, 200)} {PASSAGE.upper()} {generate_text(6, 200)}",
        PASSAGE.replace(" ", "\n", 30) + " more",
        f"{generate_text(7, 20)} {PASSAGE.rpartition(' ')[0]}",
        f"Short line.\n{replace_words(PARAGRAPH, 35, 70, 105)}\n\nShort line.",
        f"Short line.\n{replace_words(PARAGRAPH, 17, 35, 52, 70, 95, 105)}",
        replace_words(PARAGRAPH, *range(0, 140, 12)),
        f"{generate_text(8, 60)}\n{generate_text(8, 60)}",
        f"{generate_text(9, 15_000)} {PASSAGE}",
        f"{generate_text(8, 60)}\n{generate_text(8, 60)}",
        *(
            f"{generate_text(i, 30)} {PASSAGE}\n{replace_words(PARAGRAPH, i, 60, 100)}"
            for i in range(20, 45)
        ),
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = sorted(passage_dedup(spark, str(tmp_path)).collect())
    expected = reference_dedup(texts)
    assert [row.text for row in actual] == expected
    assert [row.n_removed_chars for row in actual] == [
        len(original) - len(deduped) for original, deduped in zip(texts, expected)
    ]
    assert [row.doc_id for row in actual[:10] if row.has_repeats] == [1, 2, 4, 5, 8, 9]
    assert [span.original_id for row in actual[:10] for span in row.repeats] == [
        0,
        0,
        0,
        0,
        0,
        7,
    ]


def test_removes_near_duplicate_short_paragraph_groups_and_keeps_isolated_lines(spark):
    # All texts and edits are synthetic.
    boilerplate = generate_text(50, 12)
    unique_texts = [generate_text(seed, 70) for seed in range(51, 54)]
    a, b, c, d, e, f = (
        generate_text(60 + seed, size)
        for seed, size in enumerate([31, 26, 10, 30, 12, 30])
    )
    list_items = [generate_text(100 + seed, 3) for seed in range(80)]
    cases = [
        (boilerplate, boilerplate),
        (f"{a}\n{b}\n{c}",) * 2,
        (f"{d}\n{e}\n{f}",) * 2,
        ("\n".join(list_items[:20]),) * 2,
        (
            f"{generate_text(70, 40)}\n{a}\n\n{replace_words(b, 0)}\n{c}\n{boilerplate}",
            f"{generate_text(70, 40)}\n",
        ),
        (f"{unique_texts[0]}\n{d}\n{replace_words(e, 6)}\n{f}", f"{unique_texts[0]}\n"),
        (f"{boilerplate}\n{unique_texts[1]}\n{a}\n{c}\n{unique_texts[2]}\n{b}",) * 2,
        ("\n".join(list_items), "\n".join(["", *list_items[20:]])),
    ]
    texts, expected = map(list, zip(*cases))
    actual = sorted(
        remove_repeats(documents(spark, enumerate(texts)))
        .select("doc_id", "text", "repeats")
        .collect()
    )
    assert [row.text for row in actual] == expected == reference_dedup(texts)
    assert [
        (row.doc_id, span.original_id) for row in actual for span in row.repeats
    ] == [(4, 1), (5, 2), (7, 3)]


def test_handles_edge_case_rows(spark):
    rows = [
        (None, PASSAGE),
        (None, f"x\n{PASSAGE}"),
        (1, None),
        (2, ""),
        (3, "brief"),
        (4, "brief"),
    ]
    rows += [(5, PASSAGE)] * 2
    deduped_df = remove_repeats(documents(spark, rows))
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == [
        (None, ""),
        (None, "x\n"),
        *rows[2:],
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
