"""Deduplication of binned rows. Duplicates follow the same path through every tree, so one can represent them all."""

from typing import NamedTuple

import numpy as np


class EqualRows(NamedTuple):
    """Groups of duplicate rows: one row index per group, each row's group, and the ascending group hashes in [0, 1)."""

    firsts: np.ndarray
    set_of_row: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> "EqualRows":
        """Group the duplicate rows of a byte matrix. A hash collision may split a group but never merges distinct rows."""
        padded = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
        padded[:, : rows.shape[1]] = rows
        words = padded.view(np.uint64).T
        hashes = np.zeros(len(rows), np.uint64)
        for word in words:
            hashes = (hashes ^ word) * np.uint64(0x9E3779B97F4A7C15)
            hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(
                0xBF58476D1CE4E5B9
            )
        order = hashes.argsort()
        is_first = np.arange(len(rows)) == 0
        for word in words:
            is_first[1:] |= np.diff(word[order]) != 0
        group_ids = np.empty(len(rows), np.intp)
        group_ids[order] = is_first.cumsum() - 1
        return cls(
            order[is_first],
            group_ids,
            (hashes[order[is_first]] >> np.uint64(32)) / 2.0**32,
        )
