"""Token counting with a cache keyed by text digest, so each text is encoded once per tokenizer version.

The cache is a Parquet table (text_key, n_tokens) partitioned by version. It is append-only and
each row is valid independently, so failed or concurrent runs cannot corrupt it.
"""

import hashlib
import json
import os
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm.batches import (
    iter_chunks,
    dictionary_encode_segments,
    segment_sums,
    utf8_bytes,
)
from loanloom.llm.frames import (
    join_results,
    digest,
    select_distinct_texts,
    map_texts,
    sanitize_text,
)
from loanloom.llm.tokenizer_files import read_tokenizer
from loanloom.runtime import create_small_table, temporary_copy
from loanloom.sources.storage import exists

CACHE_SCHEMA = "text_key binary, n_tokens bigint"
_BYTES_PER_VOCABULARY = 24 << 20
_BYTES_PER_CALL = 128 << 10


@dataclass(frozen=True)
class TokenCounter:
    """Token counter built from the contents of a `tokenizers` .json file or a SentencePiece model."""

    content: bytes
    is_json: bool

    @property
    def version(self) -> str:
        """Digest of the tokenizer file and library version, which together with the text determine a count."""
        library = tokenizers if self.is_json else sentencepiece
        return hashlib.sha256(
            f"{library.__name__} {library.__version__}\n".encode() + self.content
        ).hexdigest()

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer | sentencepiece.SentencePieceProcessor:
        if not self.is_json:
            return sentencepiece.SentencePieceProcessor(model_proto=self.content)
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def counts_add_up_by_word(self) -> bool:
        """Return whether the tokenizer splits before every space adjacent to a visible ASCII character."""
        if not self.is_json:
            return False
        config = json.loads(self.content)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        return (
            config.get("normalizer") is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space", True)
            and not any(
                " " in t["content"] or t["lstrip"] or t["rstrip"]
                for t in config.get("added_tokens", [])
            )
        )

    def count(self, texts: pa.StringArray) -> list[int]:
        """Count the tokens in each text, without added special tokens, truncation or padding."""
        counts = []
        for chunk in iter_chunks(texts, _BYTES_PER_CALL):
            if self.is_json:
                counts += map(
                    len,
                    self._tokenizer.encode_batch_fast(
                        chunk.to_pylist(), add_special_tokens=False
                    ),
                )
            else:
                counts += map(
                    len, self._tokenizer.encode(chunk.to_pylist(), num_threads=1)
                )
        return counts

    def count_by_word(self, texts: pa.StringArray) -> list[int]:
        """Count tokens by encoding each distinct word once. Matches `count` when `counts_add_up_by_word` is true."""
        content, offsets = utf8_bytes(texts)
        is_visible = np.pad((content > ord(" ")) & (content <= ord("~")), 1)
        is_boundary = (content == ord(" ")) & (is_visible[:-2] | is_visible[2:])
        words, word_indices, word_offsets = dictionary_encode_segments(
            content, offsets, is_boundary
        )
        return segment_sums(
            np.array(self.count(words), np.int32)[word_indices], word_offsets
        )


def _read_cached_counts(spark: SparkSession, cache_path: str) -> DataFrame:
    if not exists(spark, cache_path):
        return create_small_table(spark, [], CACHE_SCHEMA)
    return (
        spark.read.schema(CACHE_SCHEMA)
        .parquet(cache_path)
        .groupBy("text_key")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def _append_cache_misses(
    docs: DataFrame, counter: TokenCounter, cache_path: str
) -> None:
    """Count tokens for uncached texts and append the results to the cache.

    Cache misses are found using only digests, to avoid shuffling a corpus with few or no misses.
    """
    keys = docs.select(digest(sanitize_text()).alias("text_key")).distinct()
    uncached_keys = keys.join(
        _read_cached_counts(docs.sparkSession, cache_path), "text_key", "anti"
    )
    count_fn = (
        counter.count_by_word if counter.counts_add_up_by_word() else counter.count
    )
    with temporary_copy(uncached_keys) as cache_misses:
        if not cache_misses.isEmpty():
            uncached_texts = select_distinct_texts(docs, cache_misses)
            counts = map_texts(
                uncached_texts,
                lambda chunk: [count_fn(chunk)],
                "n_tokens bigint",
                _BYTES_PER_VOCABULARY,
            )
            counts.select("text_key", "n_tokens").write.mode("append").parquet(
                cache_path
            )


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_dir: str) -> DataFrame:
    """Add each full text's token count as `n_tokens`, encoding only distinct texts missing from the cache.

    `tokenizer_file` is either a `tokenizers` .json file or a SentencePiece model. Special token strings
    in a text get the library's default handling. Normalisation before hashing is limited to changes
    that cannot affect the count: null becomes an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    counter = TokenCounter(
        read_tokenizer(docs.sparkSession, tokenizer_file),
        tokenizer_file.endswith(".json"),
    )
    cache_path = f"{cache_dir.rstrip('/')}/tokenizer={counter.version}"
    _append_cache_misses(docs, counter, cache_path)
    return join_results(
        docs,
        digest(sanitize_text()),
        _read_cached_counts(docs.sparkSession, cache_path),
    )
