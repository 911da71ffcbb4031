"""Shuffle-free SentencePiece encoding and decoding of full texts, using `piece_transducer`."""

from codecs import utf_32_le_decode
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm.batches import dictionary_encode_segments
from loanloom.llm.frames import map_texts, repartition_if_few_splits
from loanloom.llm.piece_model import SPACE_MARK, PieceType, PieceModel
from loanloom.llm.piece_transducer import PieceTransducer
from loanloom.llm.tokenizer_files import read_tokenizer

_PAIR_BITS = 20
_CHUNK_BYTES = 3 << 20
_MAX_COMMON_PREFIX_LENGTH = 16
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def _code_points(texts: Iterable[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * np.uint32(40_503) + right) & np.uint32(2**_PAIR_BITS - 1)


def _common_prefix_lengths(texts: list[str]) -> list[int]:
    """Return a lower bound on the length of each text's common prefix with the previous text."""
    prefixes = (
        np.array(texts, f"U{_MAX_COMMON_PREFIX_LENGTH}")
        .view(np.uint32)
        .reshape(-1, _MAX_COMMON_PREFIX_LENGTH)
    )
    is_match = (prefixes[1:] == prefixes[:-1]) & (prefixes[1:] != 0)
    return [0, *np.logical_and.accumulate(is_match, axis=1).sum(axis=1).tolist()]


class PieceCodec:
    """Encodes and decodes Arrow batches with a compiled SentencePiece model.

    Two characters that are never adjacent within a piece always have a token boundary between them.
    Texts are split at these boundaries, and each distinct segment is encoded once per batch.
    """

    def __init__(self, model: PieceModel):
        self.model = model
        self.transducer = PieceTransducer(model)
        pairs = _code_points(
            {
                left + right
                for piece in model.ids_of(PieceType.NORMAL)
                for left, right in pairwise(piece)
            }
        )
        self.never_adjacent = np.ones(2**_PAIR_BITS, bool)
        self.never_adjacent[_hash_pairs(pairs[0::2], pairs[1::2])] = False

        surfaces = [piece.replace(SPACE_MARK, " ").encode() for piece in model.pieces]
        overrides = {
            piece_id: bytes([byte])
            for byte, piece_id in self.transducer.byte_ids.items()
        }
        overrides |= dict.fromkeys(model.ids_of(PieceType.CONTROL).values(), b"")
        overrides[self.transducer.unknown_id] = model.unknown_surface.encode()
        self.surfaces = pa.array(
            [
                overrides.get(piece_id, surface)
                for piece_id, surface in enumerate(surfaces)
            ]
        )
        self.starts_word = np.array(
            [piece.startswith(SPACE_MARK) for piece in model.pieces]
        )

    @classmethod
    def load(cls, spark: SparkSession, model_file: str) -> "PieceCodec":
        """Load and compile a SentencePiece model file."""
        return cls(PieceModel.parse(read_tokenizer(spark, model_file)))

    def _segments(
        self, texts: list[str]
    ) -> tuple[pa.BinaryArray, np.ndarray, np.ndarray]:
        """Normalise the texts and split them into UTF-32 segments with `dictionary_encode_segments`."""
        code_points = [
            _code_points([self.transducer.normalise(text)]) for text in texts
        ]
        split_masks = [
            self.never_adjacent.take(
                _hash_pairs(np.concatenate([row[:1], row[:-1]]), row)
            )
            for row in code_points
        ]
        return dictionary_encode_segments(
            np.concatenate(code_points),
            np.cumsum([0, *map(len, code_points)]),
            np.concatenate(split_masks),
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        segments, segment_indices, offsets = self._segments(texts)
        order = pc.sort_indices(segments).to_numpy()
        sorted_segments = [
            utf_32_le_decode(segment)[0]
            for segment in segments.take(order).to_numpy(zero_copy_only=False)
        ]
        ids, id_offsets = self.transducer.shortest_paths(
            sorted_segments, _common_prefix_lengths(sorted_segments)
        )
        ids_by_segment = pa.ListArray.from_arrays(
            pa.array(id_offsets, pa.int32()), pa.array(ids, pa.int32())
        )
        ids_in_input_order = ids_by_segment.take(order.argsort()).take(segment_indices)
        encoded = pa.ListArray.from_arrays(
            ids_in_input_order.offsets.take(offsets), ids_in_input_order.values
        )
        return encoded if self.transducer.byte_ids else self._merge_unknowns(encoded)

    def _merge_unknowns(self, encoded: pa.ListArray) -> pa.ListArray:
        """Collapse consecutive unknown ids into one, for models without byte fallback."""
        rows = (row.values.to_numpy() for row in encoded)
        merged = [
            ids[(ids != self.transducer.unknown_id) | (np.diff(ids, prepend=-1) != 0)]
            for ids in rows
        ]
        return pa.array(merged, encoded.type)

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces inserted by the normaliser."""
        n_spaces = 0
        for piece_id in (
            ids if self.model.adds_prefix or self.model.squeezes_spaces else ()
        ):
            surface = self.surfaces[piece_id].as_py()
            n_spaces += int(self.starts_word[piece_id])
            if surface and not (
                self.model.squeezes_spaces
                and self.starts_word[piece_id]
                and surface == b" "
            ):
                break
        return n_spaces

    def decode(self, encoded: pa.ListArray) -> list[str]:
        """Decode each list of ids to text. The inverse transducer has one arc per id, so no search is needed."""
        unknown_id = self.transducer.unknown_id
        ids = encoded.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, unknown_id)
        offsets = np.append(
            0, encoded.value_lengths().fill_null(0).to_numpy().cumsum()
        ).astype(np.int32)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.surfaces.take(ids)), b""
        )
        texts = []
        for text_bytes, (start, end) in zip(joined.to_pylist(), pairwise(offsets)):
            text_bytes = text_bytes[self._added_spaces(ids[start:end]) :]
            try:
                texts.append(text_bytes.decode())
            except UnicodeDecodeError:
                texts.append(
                    text_bytes.decode(errors="surrogateescape").translate(
                        _INVALID_BYTE_REPLACEMENTS
                    )
                )
        return texts


def encode_pieces(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Encode each full text, adding `piece_ids` (without BOS or EOS ids) and a `round_trip` flag.

    `round_trip` is true if decoding the ids reproduces the text, and false if the encoding is lossy,
    e.g. for a literal "▁". Null and empty texts produce no pieces and have `round_trip` set to true.
    """

    def encode_batch(batch: pa.StringArray) -> list:
        texts = batch.to_pylist()
        encoded = codec.encode(texts)
        return [
            encoded,
            [text == decoded for text, decoded in zip(texts, codec.decode(encoded))],
        ]

    return map_texts(
        repartition_if_few_splits(docs),
        encode_batch,
        "piece_ids array<int>, round_trip boolean",
        _CHUNK_BYTES,
    )


def decode_pieces(encoded_docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Decode `piece_ids` into a `text` column, which is null where `piece_ids` is null.

    Control ids are skipped, null and out-of-range ids decode to the unknown piece's surface form,
    and each invalid UTF-8 byte is replaced with U+FFFD.
    """

    def decode(ids: pa.Array) -> pa.Array:
        return pa.array(
            codec.decode(ids),
            pa.string(),
            mask=ids.is_null().to_numpy(zero_copy_only=False),
        )

    return encoded_docs.withColumn("text", F.arrow_udf(decode, "string")("piece_ids"))
