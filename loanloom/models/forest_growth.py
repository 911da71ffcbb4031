"""Level-by-level growth of random-forest trees from label counts, wherever those are summed.

Every random choice is a hash: a tree's bootstrap sample of its number and each row's lot, and a
node's candidate features of its path from the root. So each tree has draws of its own, and comes
out the same however the rows and the work are divided.
"""

import math
from typing import NamedTuple

import numpy as np

from loanloom.models.data import BinnedBlock, FitRows
from loanloom.models.settings import Forest
from loanloom.models.trees import (
    HistogramLayout,
    TreeNodes,
    find_best_splits,
    descend_one_level,
    gather,
    build_histogram_layout,
    leaves,
    apply_splits,
)

# How often a row is drawn, by 12 random bits: Poisson with mean 1, the limit of sampling n of n rows.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(9)])
_POISSON_DRAW_TABLE = np.searchsorted(
    _POISSON_CDF, (np.arange(2**12) + 0.5) / 2**12
).astype(np.uint8)
_SUBSET_BITS = 14
_CELLS_PER_BATCH = 16_000


def _mix_bits(bits: np.ndarray) -> np.ndarray:
    bits = (bits ^ (bits >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (bits ^ (bits >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)


def bootstrap_draws(lots: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """How often each tree, identified by a random salt, draws each row."""
    return gather(
        _POISSON_DRAW_TABLE,
        (_mix_bits(lots.astype(np.uint64) ^ salts[:, None]) >> np.uint64(52)).view(
            np.int64
        ),
    )


def pack_bins_and_labels(bins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Each cell's bin and its row's label as one number, so that one lookup finds both."""
    return 2 * bins.astype(np.uint16) + labels.astype(np.uint16)[:, None]


def label_histogram(
    layout: HistogramLayout,
    cells: np.ndarray,
    row_starts: np.ndarray,
    slots: np.ndarray,
    draws: np.ndarray,
) -> np.ndarray:
    """Good and bad draws per bin of the layout, for rows of `labelled_bins` that sit in open nodes."""
    histogram = np.zeros(2 * layout.size)
    starts = 2 * layout.starts
    width = layout.starts.shape[1]
    for first in range(0, len(slots), stride := 1 + _CELLS_PER_BATCH // width):
        some = slice(first, first + stride)
        wanted = layout.candidates.take(slots[some], axis=0, mode="clip").ravel()
        wanted += row_starts[some].repeat(width)
        places = starts.take(slots[some], axis=0, mode="clip").ravel()
        places += gather(cells, wanted)
        np.add.at(histogram, places, draws[some].repeat(width))
    return histogram.view(complex)


def _total_count(counts: np.ndarray) -> np.ndarray:
    return counts.real + counts.imag


class Rules(NamedTuple):
    """Everything that decides how one forest grows, with a salt per tree and random subsets of the features."""

    setting: Forest
    good_weight: float
    bin_counts: np.ndarray
    salts: np.ndarray
    subsets: np.ndarray

    @classmethod
    def of(cls, setting: Forest, fit: FitRows, seed: int) -> "Rules":
        """A bad row weighs 1. The first trees of a larger forest are those of a smaller one."""
        (good, bad), feature_count = fit.label_counts, len(fit.thresholds)
        salts = np.random.default_rng([seed, 0]).integers(
            0, 2**64, setting.tree_count, np.uint64
        )
        orders = (
            np.random.default_rng([seed, 1])
            .random((2**_SUBSET_BITS, feature_count))
            .argsort(axis=1)
        )
        subsets = orders[:, : math.isqrt(feature_count)].astype(np.int16)
        return cls(
            setting,
            bad / good if setting.balanced else 1.0,
            fit.bin_counts,
            salts,
            subsets,
        )


class Growth:
    """Several trees, or branches of them from nodes with the given `paths`, that gain one level at a time.

    `open_nodes` are to be split next, and `layout` holds the features that each may use.
    """

    def __init__(
        self,
        rules: Rules,
        trees: np.ndarray,
        paths: np.ndarray | None = None,
        depth: int = 0,
    ):
        self.rules = rules
        self.salts = rules.salts[trees]
        self.depth = depth
        self.nodes = leaves(len(trees))
        self.gains = np.zeros(len(rules.bin_counts))
        self.open(
            np.arange(len(trees)), _mix_bits(self.salts) if paths is None else paths
        )

    def open(self, nodes: np.ndarray, paths: np.ndarray) -> None:
        """Choose the nodes to split next, given with the hashes of their paths."""
        candidates = self.rules.subsets[
            (paths >> np.uint64(64 - _SUBSET_BITS)).view(np.int64)
        ].astype(np.intp)
        self.open_nodes, self.paths, self.layout = (
            nodes,
            paths,
            build_histogram_layout(candidates, self.rules.bin_counts),
        )

    def slots(self) -> np.ndarray:
        """Per node, its position among `open_nodes`, or -1."""
        slots = np.full(len(self.nodes.left), -1)
        slots[self.open_nodes] = np.arange(len(self.open_nodes))
        return slots

    def split(self, histogram: np.ndarray) -> np.ndarray:
        """Split the open nodes by Gini impurity, open the children that may split too, and return their sizes."""
        setting = self.rules.setting
        splits = find_best_splits(histogram, self.layout, self._merit)
        self.nodes.value[self.open_nodes] = self._bad_share(splits.left + splits.right)
        useful = (splits.gain > 0) & (
            _total_count(splits.left + splits.right) >= setting.min_split_rows
        )
        self.gains += np.bincount(
            splits.feature[useful], splits.gain[useful], len(self.gains)
        )
        first_child, self.depth = len(self.nodes.left), self.depth + 1
        self.nodes, counts = apply_splits(
            self.nodes, self.open_nodes, splits, useful, self._bad_share
        )

        paths = _mix_bits(
            self.paths[useful, None] + np.array([1, 2], np.uint64)
        ).ravel()
        may_split = np.flatnonzero(
            (counts.real * counts.imag > 0) & (self.depth < setting.max_depth)
        )
        self.open(first_child + may_split, paths[may_split])
        return _total_count(counts[may_split])

    def finish(self, rows: BinnedBlock) -> "Growth":
        """Grow all remaining levels on the given rows."""
        return self.finish_drawn(
            rows.bins, rows.labels, bootstrap_draws(rows.lots, self.salts)
        )

    def finish_drawn(
        self, bins: np.ndarray, labels: np.ndarray, draws: np.ndarray
    ) -> "Growth":
        """Like `finish`, given how often each tree draws each row."""
        cells, (row_count, width) = pack_bins_and_labels(bins, labels), bins.shape
        drawn = np.flatnonzero(draws > 0)
        slots = drawn // max(row_count, 1)
        row_starts, draws = (drawn - slots * row_count) * width, gather(
            draws, drawn
        ).astype(float)
        while len(parents := self.open_nodes):
            self.split(label_histogram(self.layout, cells, row_starts, slots, draws))
            if len(self.open_nodes):
                just_split = TreeNodes(*(array[parents] for array in self.nodes))
                slots = gather(
                    self.slots(), descend_one_level(just_split, slots, bins, row_starts)
                )
                if slots.min() < 0:
                    moving = np.flatnonzero(slots >= 0)
                    slots, row_starts, draws = (
                        gather(array, moving) for array in (slots, row_starts, draws)
                    )
        return self

    def _bad_share(self, counts: np.ndarray) -> np.ndarray:
        return counts.imag / (
            counts.real * self.rules.good_weight + counts.imag + 1e-300
        )

    def _merit(self, counts: np.ndarray) -> np.ndarray:
        """Rises, over both sides of a split, in proportion to the fall in weighted Gini impurity."""
        merit = self._bad_share(counts) * counts.imag
        merit[_total_count(counts) < self.rules.setting.min_leaf_rows] = -np.inf
        return merit
