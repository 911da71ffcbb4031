"""Compact encoding of binned rows: features with few bins are bundled into a single one-byte code.

Encoded rows are cheap to cache and shuffle, and one histogram over a code covers every feature in its bundle.
"""

from typing import NamedTuple

import numpy as np

CODE_COUNT = 256


class Bundles(NamedTuple):
    """Feature groups with at most `CODE_COUNT` bin combinations. Each lists its feature with the most bins first."""

    bin_counts: list[int]
    members: list[list[int]]

    @classmethod
    def of(cls, bin_counts: np.ndarray) -> "Bundles":
        """Pack features into bundles using first-fit decreasing on their bin counts."""
        members = []
        for feature in np.argsort(-bin_counts, kind="stable").tolist():
            if candidates := [
                bundle
                for bundle in members
                if bin_counts[bundle].prod() * bin_counts[feature] <= CODE_COUNT
            ]:
                candidates[0].append(feature)
            else:
                members.append([feature])
        return cls(bin_counts.tolist(), members)

    def encode(self, bins: np.ndarray) -> np.ndarray:
        """Encode each row of bin indices as one code per bundle."""
        codes = []
        for first, *others in self.members:
            code = bins[:, first]
            for feature in others:
                code = code * self.bin_counts[feature] + bins[:, feature]
            codes.append(code)
        return np.stack(codes, 1)

    def columns(self, codes: np.ndarray) -> np.ndarray:
        """Decode rows of codes into bin indices of shape (features, rows)."""
        columns = np.empty((len(self.bin_counts), len(codes)), np.uint8)
        for (first, *others), code in zip(self.members, np.ascontiguousarray(codes.T)):
            for feature in reversed(others):
                quotient = code // self.bin_counts[feature]
                columns[feature], code = (
                    code - quotient * self.bin_counts[feature],
                    quotient,
                )
            columns[first] = code
        return columns
