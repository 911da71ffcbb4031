"""Corpus token frequencies and the mapping from tokens to language model classes and input IDs.

A token is a lowercased run of letters and digits or a run of ASCII punctuation. The most frequent
tokens get singleton classes. All others are grouped by suffix, which tends to indicate their
language and part of speech.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.batches import iter_chunks, dictionary_encode_segments, utf8_bytes
from loanloom.llm.frames import repartition_if_few_splits, sanitize_text

_SUFFIX_LENGTH = 2
_SINGLETON_CLASS_FRACTION = 3 / 8
_COUNTING_CHUNK_BYTES = 16 << 20
_SPACE, _PUNCTUATION, _LETTER = range(3)
_BYTE_KINDS = bytes(
    (
        _SPACE
        if byte <= ord(" ")
        else _PUNCTUATION if chr(byte) in string.punctuation else _LETTER
    )
    for byte in range(256)
)


def tokenise(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Return a token dictionary, each occurrence's dictionary index, and each text's offset into those indices."""
    content, offsets = utf8_bytes(texts)
    byte_kinds = np.frombuffer(content.tobytes().translate(_BYTE_KINDS), np.uint8)
    is_token_byte = byte_kinds != _SPACE
    filtered_offsets = offsets - np.flatnonzero(~is_token_byte).searchsorted(offsets)
    tokens, token_indices, token_offsets = dictionary_encode_segments(
        content[is_token_byte],
        filtered_offsets,
        (byte_kinds != np.roll(byte_kinds, 1))[is_token_byte],
    )
    return pc.utf8_lower(tokens.cast(pa.string())), token_indices, token_offsets


def token_frequencies(docs: DataFrame) -> DataFrame:
    """Return each distinct `token` and its `count` across the full texts."""

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts in (
            chunk
            for batch in batches
            for chunk in iter_chunks(batch[0], _COUNTING_CHUNK_BYTES)
        ):
            tokens, token_indices, _ = tokenise(texts)
            yield pa.record_batch(
                {
                    "token": tokens,
                    "count": np.bincount(token_indices, minlength=len(tokens)),
                }
            )

    partial_counts = repartition_if_few_splits(docs.select(sanitize_text())).mapInArrow(
        count_batch_tokens, "token string, count bigint"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _collect_most_frequent(counts: DataFrame, column: str, limit: int) -> pa.Table:
    return (
        counts.orderBy(F.desc("count"), column).limit(limit).toArrow().combine_chunks()
    )


def _lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return each value's index in `value_set`, or `len(value_set)` if it is missing."""
    return pc.index_in(values, value_set=value_set).fill_null(len(value_set)).to_numpy()


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Summary of token counts sent to tasks: a bounded list of common tokens and the total count per class."""

    common: pa.StringArray
    common_counts: np.ndarray
    own_classes: int
    own_inputs: int
    endings: pa.StringArray
    class_totals: np.ndarray

    @classmethod
    def of(
        cls, counts: DataFrame, class_count: int, max_token_inputs: int, max_common: int
    ) -> "Vocabulary":
        """Build a vocabulary from `token_frequencies`. Long tokens are excluded from `common` to bound its byte size."""
        common = _collect_most_frequent(
            counts.filter("octet_length(token) <= 64"), "token", max_common
        )
        singletons = common[: int(_SINGLETON_CLASS_FRACTION * class_count)]
        remaining_tokens = counts.filter(
            ~F.col("token").isin(singletons["token"].to_pylist())
        )
        by_suffix = remaining_tokens.groupBy(
            F.right("token", F.lit(_SUFFIX_LENGTH)).alias("ending")
        )
        suffixes = _collect_most_frequent(
            by_suffix.agg(F.sum("count").alias("count")),
            "ending",
            class_count - len(singletons) - 1,
        )
        totals = np.concatenate(
            [singletons["count"].to_numpy(), suffixes["count"].to_numpy()]
        )
        fallback_total = (counts.agg(F.sum("count")).first()[0] or 0) - totals.sum()
        return cls(
            common["token"].combine_chunks(),
            np.append(common["count"].to_numpy(), 0),
            len(singletons),
            min(max_token_inputs, len(common)),
            suffixes["ending"].combine_chunks(),
            np.append(totals, fallback_total),
        )

    @property
    def edge(self) -> int:
        """The highest input ID, used as padding before and after a text."""
        return self.own_inputs + len(self.class_totals)

    @property
    def input_type(self) -> np.dtype:
        """The smallest dtype that can hold every input ID."""
        return np.min_scalar_type(self.edge)

    def _classes(self, tokens: pa.StringArray, ranks: np.ndarray) -> np.ndarray:
        suffix_classes = self.own_classes + _lookup_indices(
            pc.utf8_slice_codeunits(tokens, -_SUFFIX_LENGTH), self.endings
        )
        return np.where(ranks < self.own_classes, ranks, suffix_classes)

    def class_of_input(self) -> np.ndarray:
        """Return the class of each input ID, with 0 for the padding ID (`edge`)."""
        token_classes = self._classes(
            self.common[: self.own_inputs], np.arange(self.own_inputs)
        )
        return np.concatenate([token_classes, np.arange(len(self.class_totals)), [0]])

    def describe(self, tokens: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's input ID (falling back to that of its class) and its count (0 if not in `common`)."""
        ranks = _lookup_indices(tokens, self.common)
        input_ids = np.where(
            ranks < self.own_inputs,
            ranks,
            self.own_inputs + self._classes(tokens, ranks),
        )
        return input_ids.astype(self.input_type), self.common_counts[ranks]
