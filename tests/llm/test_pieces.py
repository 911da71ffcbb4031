"""Tests for the piece codec: SentencePiece parity for BPE and unigram models, and round trips."""

import random
import struct
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.llm.jobs import PIECE_MODEL, piece_encodings
from loanloom.llm.piece_model import PieceType, PieceModel
from loanloom.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from loanloom.llm.tokenizer_files import tokenizer_path
from loanloom.runtime import create_small_table
from tests.llm.corpus import documents, generate_text
from tests.support import collect_sorted_rows, read_sample_table

FRAGMENTS = [
    " ",
    " ",
    "     ",
    "▁",
    "\n",
    "\r",
    "\x00",
    *"a b ab the ing ﬁ e\u0301 梦 🧪 <s> 1 );".split(),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(),
    min_size=1,
    max_size=4,
)


def field(field_number, payload):
    """Serialize a length-delimited protobuf field."""
    size, varint_bytes = len(payload), []
    while size > 127:
        varint_bytes.append(size & 127 | 128)
        size >>= 7
    return bytes([field_number << 3 | 2, *varint_bytes, size]) + payload


def serialize_piece(text, score, kind=PieceType.NORMAL):
    return field(
        1,
        field(1, text.encode())
        + b"\x15"
        + struct.pack("<f", score)
        + bytes([0x18, kind]),
    )


def build_small_unigram_model():
    """Build a serialized model with NFKC normalization, whitespace collapsing and no byte fallback."""
    rng = random.Random(1)
    pieces = (
        "▁ a b e t h i n g f é ▁a ab ba aba ▁ab th he the ▁the in ng ing fi ea".split()
    )
    normalizer = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    serialized_pieces = b"".join(
        serialize_piece(text, -rng.uniform(2, 7)) for text in pieces
    )
    return (
        serialize_piece("<unk>", 0, PieceType.UNKNOWN)
        + serialized_pieces
        + field(3, normalizer.serialized_normalizer_spec())
    )


@cache
def codec_and_library(kind):
    model_proto = (
        Path(tokenizer_path(PIECE_MODEL)).read_bytes()
        if kind == "bpe"
        else build_small_unigram_model()
    )
    return PieceCodec(
        PieceModel.parse(model_proto)
    ), sentencepiece.SentencePieceProcessor(model_proto=model_proto)


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
@settings(max_examples=300, deadline=None)
@given(texts=TEXTS)
def test_encode_and_decode_match_sentencepiece(kind, texts):
    codec, reference = codec_and_library(kind)
    encoded = codec.encode(texts)
    assert encoded.to_pylist() == [reference.encode(text) for text in texts]
    assert codec.decode(encoded) == [
        reference.decode(ids) for ids in encoded.to_pylist()
    ]


def test_codec_matches_sentencepiece_on_random_id_sequences():
    (codec, reference), rng = codec_and_library("bpe"), random.Random(2)
    id_sequences = [
        [rng.randrange(rng.choice([400, len(reference)])) for _ in range(12)]
        for _ in range(3000)
    ]
    texts = reference.decode(id_sequences)
    assert codec.decode(pa.array(id_sequences, pa.list_(pa.int32()))) == texts
    texts += [text.replace(" ", "") for text in texts]
    assert codec.encode(texts).to_pylist() == reference.encode(texts)


def test_piece_encodings_match_sentencepiece_on_sample_documents(spark, data_dir):
    (_, reference), docs = codec_and_library("bpe"), read_sample_table(
        "documents"
    ).sort_by("doc_id")
    expected = zip(
        docs["doc_id"].to_pylist(), reference.encode(docs["text"].to_pylist())
    )
    assert collect_sorted_rows(piece_encodings(spark, data_dir)) == [
        (doc_id, len(ids), True, ids) for doc_id, ids in expected
    ]


def test_round_trip_on_edge_case_rows(spark):
    codec, _ = codec_and_library("bpe")
    rows = [
        (None, " two  spaces\n"),
        (1, None),
        (2, ""),
        *[(3, "🧪")] * 2,
        (4, generate_text(1, 50_000)),
        (5, "a" * 50_000),
    ]
    encoded_df = encode_pieces(documents(spark, [*rows, (6, "a▁b")]), codec)
    decoded_df = decode_pieces(encoded_df.drop("text"), codec).select(
        "doc_id", "text", "round_trip"
    )
    assert collect_sorted_rows(decoded_df) == [
        *((doc_id, text or "", True) for doc_id, text in rows),
        (6, "a b", False),
    ]
    assert encode_pieces(documents(spark, []), codec).count() == 0


def test_null_and_out_of_range_ids_decode_as_unknown(spark):
    ids_df = create_small_table(
        spark,
        [(1, None), (2, [1, None, -5, 10**6, 2])],
        "doc_id bigint, piece_ids array<int>",
    )
    assert collect_sorted_rows(
        decode_pieces(ids_df, codec_and_library("bpe")[0]).drop("piece_ids")
    ) == [(1, None), (2, " ⁇ " * 3)]


def test_rejects_model_with_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel.parse(
            serialize_piece("<unk>", 0, PieceType.UNKNOWN)
            + serialize_piece("<tag>", 0, PieceType.USER_DEFINED)
        )
