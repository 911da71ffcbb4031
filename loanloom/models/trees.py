"""Shared utilities for forests and boosted trees: flat node arrays, binning and split finding.

Both find splits from histograms with two sums per bin: good and bad sample counts for a forest,
residuals and Hessians for boosting. Each pair is packed into one complex number, so that a single
array operation handles both sums.
"""

import base64
import io
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.models.classifier import Classifier, sigmoid
from loanloom.models.equal_rows import EqualRows
from loanloom.operators.columns import require_columns
from loanloom.operators.partials import as_doubles, to_matrix

NO_SPLIT_BIN = 255
ROWS_SCORED_AT_ONCE = 500_000
_ROWS_PER_ROUTER = 32_000
_CELLS_PER_BATCH = 16_000
_MIN_ROWS_FOR_TRAVERSAL = 4_000
_MIN_ROWS_FOR_COMPARISON = 1_000
_COMPARISON_LEVELS = 6
_LEVELS_PER_BYTE = 8


class TreeNodes(NamedTuple):
    """Node arrays for many trees. Rows whose bin of `feature` exceeds `cut` go to `left` + 1, others to `left`.

    A leaf is its own left child and has a cut that no bin exceeds, so traversal is branchless.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray


def leaves(count: int, first: int = 0) -> TreeNodes:
    """Create `count` leaves with value 0 and node IDs starting at `first`."""
    node_ids = np.arange(first, first + count, dtype=np.int32)
    return TreeNodes(
        np.zeros(count, np.int16),
        np.full(count, NO_SPLIT_BIN, np.uint8),
        node_ids,
        np.zeros(count),
    )


def concat_nodes(
    groups: Sequence[Sequence[np.ndarray]],
) -> tuple[TreeNodes, np.ndarray]:
    """Concatenate groups of nodes, returning the combined nodes and each group's offset."""
    sizes = np.array([len(group[0]) for group in groups])
    nodes = TreeNodes(*map(np.concatenate, zip(*groups)))
    offsets = sizes.cumsum() - sizes
    nodes.left[:] += offsets.astype(np.int32).repeat(sizes)
    return nodes, offsets


def to_bins(matrix: np.ndarray, thresholds: Sequence[Sequence[float]]) -> np.ndarray:
    """Map each value to its bin index, the number of thresholds below it. Missing values go to the last bin."""
    return np.stack(
        [
            np.searchsorted(cuts, column).astype(np.uint8)
            for cuts, column in zip(thresholds, matrix.T)
        ],
        1,
    )


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `values.flat[indices]`, twice as fast as bounds-checked indexing. The indices must be valid."""
    return values.take(indices, mode="clip")


def descend_one_level(
    nodes: TreeNodes, at: np.ndarray, bins: np.ndarray, row_offsets: np.ndarray
) -> np.ndarray:
    """Advance rows, identified by their flat offsets in `bins`, from the nodes `at` to their child nodes."""
    goes_right = gather(bins, row_offsets + gather(nodes.feature, at)) > gather(
        nodes.cut, at
    )
    return (gather(nodes.left, at) + goes_right).astype(np.intp)


def traverse_trees(
    nodes: TreeNodes, bins: np.ndarray, start: np.ndarray, steps: int
) -> np.ndarray:
    """Return the node ID per tree and row, `steps` levels below `start` (given per tree or per tree and row)."""
    node_ids = (
        start
        if start.ndim == 2
        else start.repeat(len(bins)).reshape(len(start), len(bins))
    )
    row_offsets = np.arange(0, bins.size, bins.shape[1])
    for _ in range(steps):
        node_ids = descend_one_level(nodes, node_ids, bins, row_offsets)
    return node_ids


def walk_on(
    nodes: TreeNodes, columns: np.ndarray, at: np.ndarray, steps: int
) -> np.ndarray:
    """Resume traversal from the nodes `at`, skipping rows already in a leaf. `columns` holds feature-major bins."""
    if not steps:
        return at
    node_ids, rows = np.empty_like(at), np.arange(len(at))
    for _ in range(steps):
        cuts = gather(nodes.cut, at)
        if not (active_count := np.count_nonzero(cuts != NO_SPLIT_BIN)):
            break
        if 3 * active_count < 2 * len(at):
            node_ids[rows], active_indices = at, np.flatnonzero(cuts != NO_SPLIT_BIN)
            at, rows, cuts = (
                gather(array, active_indices) for array in (at, rows, cuts)
            )
        flat_indices = np.multiply(
            gather(nodes.feature, at), len(node_ids), dtype=np.intp
        )
        flat_indices += rows
        at = (gather(nodes.left, at) + (gather(columns, flat_indices) > cuts)).astype(
            np.intp
        )
    if len(at) == len(node_ids):
        return at
    node_ids[rows] = at
    return node_ids


def _route_by_comparison(
    nodes: TreeNodes, columns: np.ndarray, node: int, steps: int, frontier: list[int]
) -> np.ndarray | np.uint8:
    """Append the nodes `steps` levels below `node` to `frontier`, and return each row's position in that list."""
    if not steps or nodes.cut[node] == NO_SPLIT_BIN:
        frontier.append(node)
        return np.uint8(len(frontier) - 1)
    left = _route_by_comparison(nodes, columns, nodes.left[node], steps - 1, frontier)
    right = _route_by_comparison(
        nodes, columns, nodes.left[node] + 1, steps - 1, frontier
    )
    positions = (columns[nodes.feature[node]] > nodes.cut[node]).view(np.uint8)
    if steps > 1:
        positions *= right - left
    positions += left
    return positions


def reach(nodes: TreeNodes, columns: np.ndarray, root: int, steps: int) -> np.ndarray:
    """Return each row's node ID after descending `steps` levels of one tree.

    Near the root there are so few nodes that comparing a whole column per node is faster than per-row lookups.
    """
    frontier, row_count = [], columns.shape[1]
    top_levels = min(
        steps, _COMPARISON_LEVELS, (row_count // _MIN_ROWS_FOR_COMPARISON).bit_length()
    )
    positions = _route_by_comparison(nodes, columns, root, top_levels, frontier)
    node_ids = (
        gather(np.array(frontier, np.intp), positions)
        if len(frontier) > 1
        else np.full(row_count, root, np.intp)
    )
    return walk_on(nodes, columns, node_ids, steps - top_levels)


class TreeRouter:
    """Routes the same rows through many trees. `columns` holds their bins in feature-major order.

    The rows that go right at a split are computed once and cached as a bitset. The upper levels of any
    tree then need only a few bitwise operations per node and 64 rows, with no per-row lookups.
    """

    def __init__(self, columns: np.ndarray):
        self.columns = columns
        self._last_bins = columns.max(axis=1, initial=0).astype(np.intp)
        # Cache slot 0 is shared by all cuts that no row exceeds.
        self._first_places = 1 + self._last_bins.cumsum() - self._last_bins
        self._goes_right = np.zeros(
            (1 + self._last_bins.sum(), -(-columns.shape[1] // 64)), np.uint64
        )
        self._is_known = np.arange(len(self._goes_right)) == 0

    def _places(self, features: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        slots = np.where(
            cuts < self._last_bins[features], self._first_places[features] + cuts, 0
        )
        for index in np.flatnonzero(~self._is_known[slots]):
            if not self._is_known[slot := slots[index]]:
                bits = np.packbits(self.columns[features[index]] > cuts[index])
                (
                    self._goes_right[slot].view(np.uint8)[: len(bits)],
                    self._is_known[slot],
                ) = (bits, True)
        return slots

    def paths(
        self, nodes: TreeNodes, root: int, steps: int
    ) -> tuple[np.ndarray | slice, np.ndarray]:
        """Return an index of the nodes reachable after `steps` (at least 1) levels, and each row's position in it."""
        frontier, levels = np.array([root], np.intp), []
        for _ in range(min(steps, _LEVELS_PER_BYTE)):
            levels.append(frontier)
            frontier = np.concatenate(
                [
                    left := nodes.left[frontier],
                    left + (nodes.cut[frontier] != NO_SPLIT_BIN),
                ],
                dtype=np.intp,
            )
        ancestors = np.concatenate(levels)
        slots = self._places(nodes.feature[ancestors], nodes.cut[ancestors])

        row_masks, path_bits = (
            np.empty((len(items), self._goes_right.shape[1]), np.uint64)
            for items in (frontier, levels)
        )
        row_masks[0] = ~np.uint64(0)
        for level_bits, width in zip(path_bits, map(len, levels)):
            left = row_masks[:width]
            right = row_masks[width : 2 * width]
            self._goes_right.take(
                slots[width - 1 : 2 * width - 1], axis=0, out=right, mode="clip"
            )
            right &= left
            np.bitwise_or.reduce(right, out=level_bits)
            if 2 * width < len(frontier):
                left ^= right
        positions, *remaining_bits = np.unpackbits(
            path_bits.view(np.uint8), axis=1, count=self.columns.shape[1]
        )[::-1]
        for level_bits in remaining_bits:
            positions += positions
            positions += level_bits
        if steps == len(levels):
            return frontier, positions
        return slice(None), walk_on(
            nodes, self.columns, gather(frontier, positions), steps - len(levels)
        )

    def reach(self, nodes: TreeNodes, root: int, steps: int) -> np.ndarray:
        """Return each row's node ID after descending `steps` levels."""
        frontier, positions = self.paths(nodes, root, steps)
        return positions if isinstance(frontier, slice) else gather(frontier, positions)

    def values(
        self, nodes: TreeNodes, root: int, steps: int, rows: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each row's node value after descending `steps` levels, optionally restricted to `rows`."""
        frontier, positions = self.paths(nodes, root, steps)
        return gather(
            nodes.value[frontier],
            positions if rows is None else gather(positions, rows),
        )


def score_distinct_rows(
    bins: np.ndarray, score_fn: Callable[[TreeRouter], np.ndarray]
) -> np.ndarray:
    """Score all rows, routing duplicates only once. The last axis of `score_fn`'s result indexes the router's rows."""
    row_groups = EqualRows.of(bins)
    batches = np.array_split(
        bins[row_groups.firsts], 1 + len(row_groups.firsts) // _ROWS_PER_ROUTER
    )
    scores = np.concatenate(
        [score_fn(TreeRouter(np.ascontiguousarray(batch.T))) for batch in batches],
        axis=-1,
    )
    return scores.take(row_groups.set_of_row, axis=-1)


def sum_leaf_values(
    nodes: TreeNodes, bins: np.ndarray, roots: np.ndarray, depth: int
) -> np.ndarray:
    """Sum each row's leaf values across trees, descending at most `depth` levels."""
    if len(bins) >= _MIN_ROWS_FOR_TRAVERSAL:
        return score_distinct_rows(
            bins,
            lambda router: sum(router.values(nodes, root, depth) for root in roots),
        )
    result = np.zeros(len(bins))
    batch_size = 1 + _CELLS_PER_BATCH // max(len(bins), 1)
    for offset in range(0, len(roots), batch_size):
        result += gather(
            nodes.value,
            traverse_trees(nodes, bins, roots[offset : offset + batch_size], depth),
        ).sum(axis=0)
    return result


class HistogramLayout(NamedTuple):
    """Offsets into a flat histogram for the bins of each open node's candidate features."""

    candidates: np.ndarray
    starts: np.ndarray
    size: int


def build_histogram_layout(
    candidates: np.ndarray, bin_counts: np.ndarray
) -> HistogramLayout:
    """Build the layout from a matrix with one row of candidate features per open node."""
    lengths = bin_counts[candidates]
    return HistogramLayout(
        candidates,
        lengths.cumsum().reshape(lengths.shape) - lengths,
        int(lengths.sum()),
    )


class Splits(NamedTuple):
    """Each open node's best split, with the pair of histogram sums for each child."""

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    left: np.ndarray
    right: np.ndarray


def find_best_splits(
    histogram: np.ndarray,
    layout: HistogramLayout,
    score_fn: Callable[[np.ndarray], np.ndarray],
) -> Splits:
    """Find the splits that maximise `score_fn` summed over both children. Ties go to the first candidate and cut.

    `score_fn` returns negative infinity for a child that is too small. A node with no improving split has gain 0.
    """
    # Skip empty bins: splitting after one changes nothing, and most bins of a small node are empty.
    keep_mask = histogram != 0
    keep_mask[layout.starts] = True
    bin_indices = np.flatnonzero(keep_mask)
    sums = histogram[bin_indices]
    starts = bin_indices.searchsorted(layout.starts.ravel())

    lengths = np.diff(starts, append=len(bin_indices))
    prefix_sums = sums.cumsum()
    left = prefix_sums - (prefix_sums[starts] - sums[starts]).repeat(lengths)
    right = prefix_sums[starts + lengths - 1].repeat(lengths) - prefix_sums
    scores = score_fn(left) + score_fn(right)

    node_starts = starts[:: layout.starts.shape[1]]
    best_scores = np.maximum.reduceat(scores, node_starts)
    tied_indices = np.flatnonzero(
        scores == best_scores.repeat(np.diff(node_starts, append=len(bin_indices)))
    )
    best_indices = tied_indices[tied_indices.searchsorted(node_starts)]
    candidate_indices = starts.searchsorted(best_indices, side="right") - 1
    parent_scores = np.maximum(score_fn(left[best_indices] + right[best_indices]), 0)
    return Splits(
        feature=layout.candidates.take(candidate_indices),
        cut=bin_indices[best_indices] - layout.starts.take(candidate_indices),
        gain=np.where(
            best_scores > parent_scores * (1 + 1e-12), best_scores - parent_scores, 0.0
        ),
        left=left[best_indices],
        right=right[best_indices],
    )


def apply_splits(
    nodes: TreeNodes,
    open_nodes: np.ndarray,
    splits: Splits,
    selected: np.ndarray,
    value: Callable[[np.ndarray], np.ndarray],
) -> tuple[TreeNodes, np.ndarray]:
    """Append two leaves for each `selected` split. Return the updated nodes and the new leaves' histogram sums."""
    parents = open_nodes[selected]
    first_child = len(nodes.left)
    sums = np.column_stack([splits.left[selected], splits.right[selected]]).ravel()
    updated = TreeNodes(
        *map(
            np.concatenate,
            zip(nodes, leaves(len(sums), first_child)._replace(value=value(sums))),
        )
    )
    updated.feature[parents], updated.cut[parents] = (
        splits.feature[selected],
        splits.cut[selected],
    )
    updated.left[parents] = first_child + 2 * np.arange(len(parents))
    return updated, sums


@dataclass(frozen=True, eq=False)
class TreeClassifier(Classifier):
    """A tree ensemble. Leaf values are averaged for a forest and added to `base_log_odds` for boosting."""

    features: list[str]
    thresholds: list[list[float]]
    depth: int
    gains: list[float]
    base_log_odds: float | None
    roots: np.ndarray
    nodes: TreeNodes

    def _chances(self, bins: np.ndarray) -> np.ndarray:
        sums = sum_leaf_values(self.nodes, bins, self.roots, self.depth)
        return (
            (sums / len(self.roots)).clip(0, 1)
            if self.base_log_odds is None
            else sigmoid(self.base_log_odds + sums)
        )

    def probability(self, matrix: np.ndarray) -> np.ndarray:
        return self._chances(to_bins(matrix, self.thresholds))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `prob_class_1`. Batches are buffered, as binned rows are compact and deduplicate better in bulk."""

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            buffer = []
            for batch in batches:
                buffer.append(to_bins(to_matrix(batch.flatten()), self.thresholds))
                if sum(map(len, buffer)) >= ROWS_SCORED_AT_ONCE:
                    yield pa.array(self._chances(np.concatenate(buffer)))
                    buffer = []
            if buffer:
                yield pa.array(self._chances(np.concatenate(buffer)))

        inputs = F.expr(f"struct({', '.join(as_doubles(self.features))})")
        return require_columns(df, *self.features).withColumn(
            "prob_class_1", F.arrow_udf(score_batches, "double")(inputs)
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total split gain, or all zeros if no tree has a split."""
        return {
            name: gain / (sum(self.gains) or 1)
            for name, gain in zip(self.features, self.gains)
        }

    def _state(self) -> dict:
        """Serialise the model, storing features and children only for split nodes, and values only for leaves."""
        (feature, cut, left, value), archive = self.nodes, io.BytesIO()
        splits = {
            "feature": feature[cut != NO_SPLIT_BIN],
            "left_steps": np.diff(left[cut != NO_SPLIT_BIN], prepend=np.int32(0)),
        }
        np.savez(
            archive,
            roots=self.roots,
            cut=cut,
            value=value[cut == NO_SPLIT_BIN],
            **splits,
        )
        metadata = {
            name: value
            for name, value in vars(self).items()
            if name not in ("roots", "nodes")
        }
        return metadata | {
            "npz_zlib_base64": base64.b64encode(
                zlib.compress(archive.getbuffer(), level=1)
            ).decode()
        }

    @classmethod
    def _from_state(cls, state: dict) -> "TreeClassifier":
        metadata = dict(state)
        arrays = np.load(
            io.BytesIO(
                zlib.decompress(base64.b64decode(metadata.pop("npz_zlib_base64")))
            )
        )
        is_split = (cut := arrays["cut"]) != NO_SPLIT_BIN
        nodes = leaves(len(cut))._replace(cut=cut)
        nodes.feature[is_split], nodes.left[is_split] = (
            arrays["feature"],
            arrays["left_steps"].cumsum(),
        )
        nodes.value[~is_split] = arrays["value"]
        return cls(**metadata, roots=arrays["roots"], nodes=nodes)
