"""MinHash LSH keys for detecting duplicate passages across texts.

Each paragraph (a line of any length) gets one key per band of its MinHash signature. A single edit
can sharply reduce a short paragraph's similarity, so adjacent short paragraphs are also hashed in
groups of at least `min_words` words. A passage pasted into the middle of a paragraph barely changes
those signatures, so each sliding window of `min_words` words also gets a single-row band: the minimum
hash of its long shingles. Identical windows always collide, and adjacent windows usually share a key,
which keeps the key count low (winnowing, Schleimer et al. 2003).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

_SEED_SHARE = 0.4
_SHINGLES_PER_BATCH = 1024


def tune_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the most selective (bands, rows) whose collision probability at `threshold` is at least `recall`."""
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if 1 - (1 - threshold**rows) ** bands >= recall:
                return bands, rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at similarity {threshold}"
    )


class _Paragraphs(NamedTuple):
    """Word range (`words`), index range into `shingles` (`owns`) and band keys (`bands`) per paragraph or group."""

    words: np.ndarray
    owns: np.ndarray
    bands: np.ndarray
    shingles: np.ndarray


@dataclass(frozen=True)
class Sketcher:
    """Computes LSH keys for finding duplicate passages of at least `min_words` words.

    Text is lowercased and split on ASCII whitespace. Paragraphs are near-duplicates when the Jaccard
    similarity of their shingles is at least `threshold`. A pair exactly at the threshold is detected
    with probability `recall`, and more similar pairs almost always. A paragraph shorter than one
    shingle only matches paragraphs with the same words.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 96

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError("A shingle needs from one word to min_words")

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            np.random.default_rng(0).integers(
                0, 2**64, max(self.min_words, self.max_hashes), np.uint64
            )
            | 1
        )

    @cached_property
    def _permutations(self) -> np.ndarray:
        shape = tune_bands(self.threshold, self.recall, self.max_hashes)
        return np.random.default_rng(1).integers(0, 2**64, (*shape, 1), np.uint64) | 1

    def _grams(self, word_hashes: np.ndarray, n: int) -> np.ndarray:
        return (
            np.correlate(word_hashes, self._multipliers[:n])
            if len(word_hashes) >= n
            else word_hashes[:0]
        )

    def _groups(self, lines: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
        """Split each run of short lines into groups of at least `min_words` words, adding any remainder to the last.

        Groups are disjoint because overlapping groups would be similar and link unrelated text into one component.
        """
        for is_short, run in groupby(
            lines, lambda line: line[1] - line[0] < self.min_words
        ):
            if is_short:
                (start, *_), ends = zip(*run)
                for end in ends:
                    if (
                        end - start >= self.min_words
                        and not 0 < ends[-1] - end < self.min_words
                    ):
                        yield start, end
                        start = end

    def _bands(self, shingles: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Return one row of LSH band keys for each shingle range."""
        bands, rows, _ = self._permutations.shape
        signatures = np.full((bands, rows, len(ranges)), 2**64 - 1, np.uint64)
        # Pad because `reduceat` requires each range's exclusive end to be a valid index.
        padded = np.append(shingles, np.uint64(0))
        for offset in range(0, len(shingles), _SHINGLES_PER_BATCH):
            batch = padded[offset : offset + _SHINGLES_PER_BATCH + 1]
            clipped = np.minimum(np.maximum(ranges - offset, 0), len(batch) - 1)
            in_batch = clipped[:, 0] < clipped[:, 1]
            min_hashes = np.minimum.reduceat(
                self._permutations * batch, clipped[in_batch].ravel(), axis=2
            )[..., ::2]
            signatures[..., in_batch] = np.minimum(
                signatures[..., in_batch], min_hashes
            )
        return (self._multipliers[:rows] @ signatures).T.view(np.int64)

    def _paragraphs(
        self, word_hashes: np.ndarray, line_starts: list[int]
    ) -> _Paragraphs:
        lines = [(start, end) for start, end in pairwise(line_starts) if start < end]
        spans = [
            (start, end)
            for start, end in chain(lines, self._groups(lines))
            if end - start >= self.shingle_words
        ]
        short_spans = [
            (start, end) for start, end in lines if end - start < self.shingle_words
        ]
        ngrams = self._grams(word_hashes, self.shingle_words)
        shingles = np.concatenate(
            [
                ngrams,
                *(
                    self._grams(word_hashes[start:end], end - start)
                    for start, end in short_spans
                ),
            ]
        )
        ngram_ranges = [(start, end - self.shingle_words + 1) for start, end in spans]
        shingle_ranges = np.array(
            [*ngram_ranges, *pairwise(range(len(ngrams), len(shingles) + 1))]
        )
        return _Paragraphs(
            np.array(spans + short_spans),
            shingle_ranges,
            self._bands(shingles, shingle_ranges),
            shingles,
        )

    def _window_keys(self, word_hashes: np.ndarray) -> np.ndarray:
        if len(word_hashes) < self.min_words:
            return np.empty(0, np.int64)
        seed_words = math.ceil(_SEED_SHARE * self.min_words)
        seed_hashes = self._grams(word_hashes, seed_words).view(np.int64)
        return sliding_window_view(
            seed_hashes, len(word_hashes) - self.min_words + 1
        ).min(axis=0)

    def _sketch(
        self, word_hashes: np.ndarray, line_starts: list[int]
    ) -> tuple[_Paragraphs, np.ndarray, np.ndarray]:
        """Return the paragraphs, the window keys, and the sorted union of band and window keys."""
        paragraphs = self._paragraphs(word_hashes, line_starts)
        window_keys = self._window_keys(word_hashes)
        return (
            paragraphs,
            window_keys,
            _sorted_unique(np.append(window_keys, paragraphs.bands)),
        )

    def keys(self, text: str) -> tuple[int, np.ndarray]:
        """Return the text's word count and its distinct keys in ascending order."""
        word_hashes, line_starts = _hash_words(text)
        if not len(word_hashes):
            return 0, np.empty(0, np.int64)
        return len(word_hashes), self._sketch(word_hashes, line_starts)[-1]

    def colliding_units(
        self, text: str, key_positions: list[int]
    ) -> tuple[list[tuple], np.ndarray]:
        """Return the paragraphs and windows that have a key at one of `key_positions` in the text's `keys`.

        Each paragraph or group is a tuple of (start, end, first word index, word count, shingle digest,
        colliding bands, shingles). Windows are returned as an array whose rows hold starts, ends, first
        word indices, keys and hashes. Starts and ends are code point offsets.
        """
        (word_hashes, line_starts), (starts, ends) = _hash_words(text), _word_bounds(
            text
        )
        paragraphs, window_keys, keys = self._sketch(word_hashes, line_starts)
        key_collides = np.bincount(key_positions, minlength=len(keys)) > 0
        units = []
        band_collides = key_collides[keys.searchsorted(paragraphs.bands)]
        for row in np.flatnonzero(band_collides.any(axis=1)):
            (start_word, end_word), colliding_bands = (
                paragraphs.words[row],
                paragraphs.bands[row, band_collides[row]],
            )
            unique_shingles = _sorted_unique(
                paragraphs.shingles[slice(*paragraphs.owns[row])].view(np.int64)
            )
            span = (
                starts[start_word],
                ends[end_word - 1],
                start_word,
                end_word - start_word,
            )
            units.append(
                (
                    *span,
                    xxhash.xxh3_128_digest(unique_shingles),
                    colliding_bands,
                    unique_shingles,
                )
            )
        hashes = self._grams(word_hashes, self.min_words).view(np.int64)
        idx = np.flatnonzero(key_collides[keys.searchsorted(window_keys)])
        return units, np.stack(
            [
                starts[idx],
                ends[idx + self.min_words - 1],
                idx,
                window_keys[idx],
                hashes[idx],
            ]
        )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.append(True, sorted_values[1:] != sorted_values[:-1])]


def _word_bounds(text: str) -> np.ndarray:
    """Return the start offsets and end offsets of all words, in code points."""
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    is_space = (code_points == ord(" ")) | (
        (code_points >= ord("\t")) & (code_points <= ord("\r"))
    )
    return np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T


def _hash_words(text: str) -> tuple[np.ndarray, list[int]]:
    """Return the word hashes and the word offset of each line, with the total word count as the final offset."""
    lines = [line.split() for line in text.lower().encode().split(b"\n")]
    hashes = b"".join(map(xxhash.xxh3_64_digest, chain.from_iterable(lines)))
    return np.frombuffer(hashes, np.uint64), np.cumsum([0, *map(len, lines)]).tolist()
