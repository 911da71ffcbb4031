"""Exact cosine similarity self-join using the epsilon grid order (Böhm et al. 2001).

Unit vectors with cosine similarity t lie within epsilon = sqrt(2 - 2t), and projecting them onto
principal axes never increases their distance. Vectors are sorted by their cell in a grid of width
epsilon on those axes. Two intervals of that sequence are joined by recursive splitting, and are
pruned once their bounding boxes are more than epsilon apart. Spark runs the recursion down to block
pairs, regardless of group size, and tasks continue it within each pair. Only the projections are
sorted; the full vector is replicated once per candidate pair that includes its block.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.components import Edges, spanning_edges
from loanloom.llm.frames import broadcast_if_small
from loanloom.operators.skew import join_lookup, add_row_numbers
from loanloom.runtime import materialize

BLOCK_ROWS = 65_536
# Blocks of high-dimensional vectors get fewer rows, so task memory does not grow with the dimension.
BLOCK_VALUES = 1 << 22
SAMPLE_ROWS = 4096
AXES = 12
_GROUP_COLS = ["label", "dimension"]
_FAN_OUT = 8
_LEAF_ROWS = 256
# Also covers the error from rounding the projections to single precision.
_ROUNDING_TOLERANCE = 1e-6

# Maps each vector dimension to a matrix whose columns are the leading principal axes.
Axes = dict[int, np.ndarray]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix.astype(np.float64) / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a row mask and the matching L2-normalized vectors for each distinct dimension."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        yield dims == dim, _normalize_rows(
            vectors.filter(dims == dim).flatten().to_numpy().reshape(-1, dim)
        )


def _fit_principal_axes(vectors: DataFrame, sample_rows: int) -> Axes:
    sample = (
        vectors.orderBy(F.xxhash64("node"))
        .limit(sample_rows)
        .select("embedding")
        .toArrow()
    )
    return {
        unit_vectors.shape[1]: np.linalg.svd(
            unit_vectors - unit_vectors.mean(axis=0), full_matrices=False
        )
        .Vh[:AXES]
        .T
        for _, unit_vectors in _group_by_dimension(sample[0].combine_chunks())
    }


def _project(unit_vectors: np.ndarray, axes: Axes) -> np.ndarray:
    """Project onto the principal axes, or take the first `AXES` coordinates if the dimension was not sampled."""
    return (
        unit_vectors @ axes[unit_vectors.shape[1]]
        if unit_vectors.shape[1] in axes
        else unit_vectors[:, :AXES]
    )


def _projection_column(axes: Axes) -> Column:
    def project_batch(embeddings: pa.Array) -> pa.Array:
        points = np.zeros((len(embeddings), AXES), np.float32)
        for row_mask, unit_vectors in _group_by_dimension(embeddings):
            coordinates = _project(unit_vectors, axes)
            points[row_mask, : coordinates.shape[1]] = coordinates
        return pa.ListArray.from_arrays(
            np.arange(0, points.size + 1, AXES, np.int32), points.ravel()
        )

    return F.arrow_udf(project_batch, "array<float>")("embedding")


def _bounding_box_aggs(low_col: str, high_col: str) -> list[Column]:
    return [
        F.array(*(F.min(F.col(low_col)[axis]) for axis in range(AXES))).alias("low"),
        F.array(*(F.max(F.col(high_col)[axis]) for axis in range(AXES))).alias("high"),
    ]


def _assign_grid_order(
    vectors: DataFrame, axes: Axes, epsilon: float, block_rows: int
) -> DataFrame:
    """Return each node's projected `point`, its `position` in its group's grid order, and its `block`."""
    points = materialize(
        vectors.select(*_GROUP_COLS, "node", _projection_column(axes).alias("point"))
    )
    with_cells = points.withColumn(
        "cell", F.transform("point", lambda value: F.floor(value / epsilon))
    )
    numbered = add_row_numbers(
        with_cells, _GROUP_COLS, ["cell", "node"], "position"
    ).drop("cell")
    rows_per_block = f"greatest(least({block_rows}, {BLOCK_VALUES} div dimension), 1)"
    return materialize(
        numbered.selectExpr("*", f"(position - 1) div {rows_per_block} AS block")
    )


def _find_candidate_block_pairs(grid_order: DataFrame, epsilon: float) -> DataFrame:
    """Return each group's block pairs (`first` <= `second`) that remain after bounding box pruning."""
    blocks = materialize(
        grid_order.groupBy(*_GROUP_COLS, "block").agg(
            *_bounding_box_aggs("point", "point")
        )
    )
    last_block = blocks.agg(F.max("block")).first()[0] or 0
    widths = [1]
    while widths[-1] * _FAN_OUT <= last_block:
        widths.append(widths[-1] * _FAN_OUT)
    gaps = (
        f"greatest(first_low[{i}] - second_high[{i}], second_low[{i}] - first_high[{i}], 0)"
        for i in range(AXES)
    )
    within_epsilon = f"{' + '.join(f'pow({gap}, 2)' for gap in gaps)} <= {epsilon**2}D"

    pairs = blocks.filter("block = 0").selectExpr(
        *_GROUP_COLS, "block AS first", "block AS second"
    )
    for width in reversed(widths):
        boxes = materialize(
            blocks.groupBy(*_GROUP_COLS, F.expr(f"block div {width} AS block")).agg(
                *_bounding_box_aggs("low", "high")
            )
        )
        for side, other_side in (("first", "second"), ("second", "first")):
            children = F.explode(
                F.sequence(F.col(side) * _FAN_OUT, (F.col(side) + 1) * _FAN_OUT - 1)
            )
            side_boxes = boxes.toDF(*_GROUP_COLS, side, f"{side}_low", f"{side}_high")
            pairs = join_lookup(
                pairs.withColumn(side, children),
                side_boxes,
                [*_GROUP_COLS, side],
                [other_side],
            )
        pairs = materialize(
            pairs.filter(f"first <= second AND {within_epsilon}").select(
                *_GROUP_COLS, "first", "second"
            )
        )
    return pairs


class Sequence(NamedTuple):
    """A task's vectors, sorted in grid order."""

    nodes: np.ndarray
    weights: np.ndarray
    points: np.ndarray
    units: np.ndarray

    @classmethod
    def of(cls, members: pa.Table, axes: Axes) -> "Sequence":
        """Build a sequence from the sorted rows of one or two blocks."""
        unit_vectors = _normalize_rows(
            members["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(members), -1)
        )
        return cls(
            members["node"].to_numpy(),
            members["weight"].to_numpy(),
            _project(unit_vectors, axes),
            unit_vectors,
        )

    def join(
        self, first: slice, second: slice, threshold: float, epsilon: float
    ) -> Iterator[Edges]:
        """Yield the positions of matching pairs between two intervals, which must be disjoint or identical."""
        points_a = self.points[first]
        points_b = self.points[second]
        gaps = np.maximum(
            points_a.min(axis=0) - points_b.max(axis=0),
            points_b.min(axis=0) - points_a.max(axis=0),
        ).clip(0)
        if gaps @ gaps > epsilon**2:
            return
        if max(len(points_a), len(points_b)) <= _LEAF_ROWS:
            is_similar = self.units[first] @ self.units[second].T >= threshold
            rows, columns = np.nonzero(
                np.triu(is_similar, 1) if first == second else is_similar
            )
            yield rows + first.start, columns + second.start
            return
        for left in _split_interval(first):
            for right in _split_interval(second):
                if left.start <= right.start:
                    yield from self.join(left, right, threshold, epsilon)


def _split_interval(interval: slice) -> list[slice]:
    middle = (interval.start + interval.stop) // 2
    is_leaf = interval.stop - interval.start <= _LEAF_ROWS
    return (
        [interval]
        if is_leaf
        else [slice(interval.start, middle), slice(middle, interval.stop)]
    )


def _join_blocks(
    members: pa.Table, axes: Axes, threshold: float, epsilon: float
) -> pa.Table:
    """Join two blocks, or self-join a single block."""
    sequence = Sequence.of(members.sort_by("position"), axes)
    _, block_sizes = np.unique(members["block"].to_numpy(), return_counts=True)
    n_nodes = len(sequence.nodes)
    neighbor_weights = np.zeros(n_nodes, np.int64)
    roots = np.arange(n_nodes)

    def accumulate_weights(edges: Iterator[Edges]) -> Iterator[Edges]:
        for rows, columns in edges:
            np.add.at(neighbor_weights, rows, sequence.weights[columns])
            np.add.at(neighbor_weights, columns, sequence.weights[rows])
            yield rows, columns

    intervals = slice(0, block_sizes[0]), slice(n_nodes - block_sizes[-1], n_nodes)
    for positions, root_positions in spanning_edges(
        accumulate_weights(sequence.join(*intervals, threshold, epsilon))
    ):
        roots[positions] = root_positions
    result = {
        "node": sequence.nodes,
        "other": sequence.nodes[roots],
        "partners": neighbor_weights,
    }
    return pa.table(result).filter(neighbor_weights > 0)


def cosine_join(
    vectors: DataFrame,
    threshold: float,
    block_rows: int = BLOCK_ROWS,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Self-join finite, non-zero vectors (node, label, weight, embedding) within each label and dimension.

    Returns partial aggregates (node, other, partners) instead of all pairs: a node's `partners` sum to
    the total weight of its neighbors, and the (node, other) edges preserve the connected components.
    The principal axes are fitted on at most `sample_rows` vectors; the sample does not affect the result.
    """
    epsilon = math.sqrt(2 - 2 * threshold) + _ROUNDING_TOLERANCE
    with_dims = vectors.withColumn("dimension", F.size("embedding"))
    axes = _fit_principal_axes(vectors, sample_rows)
    grid_order = _assign_grid_order(with_dims, axes, epsilon, block_rows)
    pairs_by_block = _find_candidate_block_pairs(grid_order, epsilon).withColumn(
        "block", F.explode(F.array_distinct(F.array("first", "second")))
    )
    with_blocks = with_dims.join(
        broadcast_if_small(grid_order.select("node", "position", "block")), "node"
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_blocks(tile, axes, threshold, epsilon)

    tiles = with_blocks.join(
        broadcast_if_small(pairs_by_block), [*_GROUP_COLS, "block"]
    ).groupBy(*_GROUP_COLS, "first", "second")
    return tiles.applyInArrow(join_tile, "node bigint, other bigint, partners bigint")
