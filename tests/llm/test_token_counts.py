"""Tests for token counting against the reference tokenizer libraries, and for the count cache."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loanloom.llm.jobs import COUNTING_TOKENIZER, PIECE_MODEL, token_lengths
from loanloom.llm.token_counts import TokenCounter, count_tokens
from loanloom.llm.tokenizer_files import tokenizer_path
from tests.llm.corpus import documents, generate_text
from tests.support import collect_sorted_rows

JSON_FILE = tokenizer_path(COUNTING_TOKENIZER)
MODEL_FILE = tokenizer_path(PIECE_MODEL)
LIBRARY = Tokenizer.from_file(JSON_FILE)
COUNTER = TokenCounter(Path(JSON_FILE).read_bytes(), is_json=True)
FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "'s",
    "'",
    "the",
    "é",
    "12",
    "!",
    "😀",
    "<|endoftext|>",
]


def reference_token_count(text):
    return len(LIBRARY.encode(text or "", add_special_tokens=False))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_count_by_word_matches_reference(texts):
    assert COUNTER.count_by_word(pa.array(texts)) == [
        reference_token_count(text) for text in texts
    ]


def test_count_by_word_requires_tokenizer_that_splits_on_spaces():
    assert COUNTER.counts_add_up_by_word()
    assert not TokenCounter(
        Path(tokenizer_path("word_bpe_49k.json")).read_bytes(), True
    ).counts_add_up_by_word()


def test_token_lengths_handles_edge_case_rows_without_truncation(
    spark, tmp_path, as_if_large
):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "né <|endoftext|>"),
        *[(4, "twice")] * 2,
        (5, generate_text(1, 100_000)),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            reference_token_count(text),
            reference_token_count(text) > 512,
        )
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(token_lengths(spark, str(tmp_path))) == expected


def test_encodes_only_distinct_cache_misses_and_caches_per_tokenizer(spark, tmp_path):
    def collect_counts(texts, tokenizer_file=JSON_FILE):
        counts_df = count_tokens(
            documents(spark, enumerate(texts)), tokenizer_file, str(tmp_path)
        )
        return [
            count
            for _, count in collect_sorted_rows(counts_df.select("doc_id", "n_tokens"))
        ]

    assert collect_counts([]) == []
    assert collect_counts(["old text", "old text"]) == [2, 2]
    # Cache a deliberately wrong count to verify that a cache hit is not re-encoded.
    (cache_dir,) = tmp_path.iterdir()
    cached_keys = pq.read_table(cache_dir, columns=["text_key"])
    pq.write_table(
        cached_keys.append_column("n_tokens", pa.array([-1])),
        cache_dir / "altered.parquet",
    )
    assert collect_counts(["old text", "new", "new", None, ""]) == [-1, 1, 1, 0, 0]
    assert pq.read_table(cache_dir).num_rows == 4
    piece_ids = sentencepiece.SentencePieceProcessor(MODEL_FILE).encode("old text")
    assert collect_counts(["old text"], MODEL_FILE) == [len(piece_ids)]
