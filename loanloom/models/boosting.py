"""Gradient-boosted trees (Friedman 2001). Trees are trained sequentially, each on up-to-date gradients.

Each tree level needs one gradient histogram. Spark aggregates the histograms over all training rows in
one pass per level, shared by all folds and settings of a grid. The trees are bitwise identical
regardless of how the rows are partitioned.
Rows are binned once, then deduplicated and weighted by their duplicate count. A pass builds the histogram
of only the smaller child of each split, since its sibling's follows by subtraction from the parent, and it
processes a whole feature bundle at a time. Passes run on a cached RDD, because with thousands of them,
query planning would take longer than the aggregation itself.
Models that differ only in their number of trees are prefixes of one another.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel

from loanloom.models.bundles import CODE_COUNT, Bundles
from loanloom.models.classifier import sigmoid
from loanloom.models.data import (
    Block,
    FitRows,
    TrainingData,
    iter_blocks,
    coalesce_blocks,
)
from loanloom.models.equal_rows import EqualRows
from loanloom.models.settings import Boosting
from loanloom.models.trees import (
    TreeNodes,
    TreeRouter,
    TreeClassifier,
    find_best_splits,
    gather,
    build_histogram_layout,
    leaves,
    concat_nodes,
    apply_splits,
)
from loanloom.operators.partials import (
    FAN_IN,
    PACKED_SCHEMA,
    add,
    pack,
    reduce_partitions,
    unpack,
)
from loanloom.runtime import cached, run_concurrently

LEAF_L2_PENALTY = 1.0
MIN_HESSIAN = 1e-3
# The cached log-odds are refreshed at this interval, and periodically recomputed from scratch to keep the lineage short.
PASSES_PER_CHECKPOINT = 20
CHECKPOINTS_PER_LINEAGE = 25
# A row counts once for each model that is fitted on it.
MODEL_ROWS_PER_TASK = 4_000_000
_MIN_MODEL_ROWS_PER_TASK = 80_000
_BLOCK_ROWS = 50_000
# Gradients are quantised to this unit so that their sums do not depend on summation order.
_UNIT = 2.0**-20
_ROOT = np.zeros(1, np.intp)


def _gradients(
    labels: np.ndarray, copies: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Return each row's log-loss residual (real part) and Hessian (imaginary part), weighted by `copies`."""
    probs, scales = sigmoid(log_odds), copies * _UNIT
    gradients = np.empty(len(probs), complex)
    for component, values in (
        (gradients.real, labels - probs),
        (gradients.imag, probs * (1 - probs)),
    ):
        values *= 1 / _UNIT
        np.multiply(np.rint(values, out=values), scales, out=component)
    return gradients


def _map_codes_to_bins(bundles: Bundles) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return, per bundle, the histogram indices of its features' bins and a bin-by-code indicator matrix."""
    bin_counts = np.array(bundles.bin_counts)
    features = np.arange(len(bin_counts)).repeat(bin_counts)
    bins = np.arange(len(features)) - (bin_counts.cumsum() - bin_counts)[features]
    columns = bundles.columns(
        np.arange(CODE_COUNT, dtype=np.uint8)[:, None].repeat(
            len(bundles.members), axis=1
        )
    )
    bin_indices = [
        np.flatnonzero((features[:, None] == members).any(axis=1))
        for members in bundles.members
    ]
    return [
        (indices, (columns[features[indices]] == bins[indices, None]).astype(float))
        for indices in bin_indices
    ]


def _gradient_histogram(
    codes: np.ndarray,
    gradients: np.ndarray,
    slots: np.ndarray,
    slot_count: int,
    bin_mappings: list,
) -> np.ndarray:
    """Sum the gradients by node slot and bin, given each row's slot and its code in each bundle."""
    histogram = np.empty(
        (sum(len(bin_indices) for bin_indices, _ in bin_mappings), slot_count), complex
    )
    slot_offsets = slots * CODE_COUNT
    for bundle_codes, (bin_indices, indicator) in zip(codes, bin_mappings):
        code_sums = np.zeros(slot_count * CODE_COUNT, complex)
        np.add.at(code_sums, slot_offsets + bundle_codes, gradients)
        histogram[bin_indices] = (
            indicator @ code_sums.reshape(slot_count, -1).T.copy().view(float)
        ).view(complex)
    return histogram.T


def _merit(sums: np.ndarray) -> np.ndarray:
    scores = sums.real**2 / (sums.imag + LEAF_L2_PENALTY)
    scores[sums.imag < MIN_HESSIAN] = -np.inf
    return scores


class _BoostingState:
    """Training state of one model: its completed `trees`, their `gains`, and the tree in progress (`growing`)."""

    def __init__(self, setting: Boosting, fit: FitRows):
        self.setting = setting
        self.fit = fit
        self.trees = []
        self.gains = []
        self.base_log_odds = math.log(fit.label_counts[1] / fit.label_counts[0])
        self._plant()

    def _plant(self) -> None:
        self.growing, self.open_nodes, self.depth, self.gain = (
            leaves(1),
            _ROOT,
            0,
            np.zeros(len(self.fit.thresholds)),
        )
        self.counted, self.parents = _ROOT, None

    @property
    def is_finished(self) -> bool:
        return len(self.trees) == self.setting.tree_count

    def _newton_step(self, sums: np.ndarray) -> np.ndarray:
        return self.setting.learning_rate * sums.real / (sums.imag + LEAF_L2_PENALTY)

    def _with_siblings(self, child_histograms: np.ndarray) -> np.ndarray:
        """Return the histograms of all open nodes, deriving each sibling's by subtraction from its parent's."""
        histogram = child_histograms.repeat(2, axis=0)
        child_indices = self.counted - self.open_nodes[0]
        histogram[child_indices ^ 1] = self.parents - child_histograms
        return histogram

    def grow(self, node_histograms: np.ndarray) -> TreeNodes:
        """Add a level from the `counted` nodes' histograms and return the tree. Start a new tree if it is complete."""
        histogram = (
            self._with_siblings(node_histograms) if self.depth else node_histograms
        )
        layout = build_histogram_layout(
            np.tile(np.arange(len(self.gain)), (len(self.open_nodes), 1)),
            self.fit.bin_counts,
        )
        splits = find_best_splits(histogram.ravel(), layout, _merit)
        self.growing.value[self.open_nodes] = self._newton_step(
            splits.left + splits.right
        )
        self.gain += np.bincount(splits.feature, splits.gain, len(self.gain))
        tree, sums = apply_splits(
            self.growing, self.open_nodes, splits, splits.gain > 0, self._newton_step
        )
        self.open_nodes, self.parents = (
            np.arange(len(self.growing.left), len(tree.left)),
            histogram[splits.gain > 0],
        )
        self.counted = self.open_nodes[::2] + (sums.imag[1::2] < sums.imag[::2])
        self.growing, self.depth = tree, self.depth + 1
        if self.depth == self.setting.max_depth or not len(self.open_nodes):
            self.trees.append(tree)
            self.gains.append(self.gain)
            self._plant()
        return tree

    def prefix(self, features: list[str], tree_count: int) -> TreeClassifier:
        """Build a classifier from the first `tree_count` trees."""
        nodes, roots = concat_nodes(self.trees[:tree_count])
        thresholds = [edges.tolist() for edges in self.fit.thresholds]
        gains = sum(self.gains[:tree_count]).tolist()
        return TreeClassifier(
            features,
            thresholds,
            self.setting.max_depth,
            gains,
            self.base_log_odds,
            roots,
            nodes,
        )


class _PassSpec(NamedTuple):
    """One model's inputs to a histogram pass. `recent` holds the completed trees not yet in the cached log-odds."""

    max_depth: int
    recent: list[TreeNodes]
    growing: TreeNodes
    depth: int
    counted: np.ndarray


def _deduplicate_rows(
    rows: np.ndarray, copies: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct rows, their total duplicate counts and their hashes, sorted by hash."""
    groups = EqualRows.of(rows)
    copies = np.bincount(groups.set_of_row, copies)
    return (
        rows[groups.firsts],
        copies.astype(np.min_scalar_type(int(copies.max(initial=0)))),
        groups.hashes,
    )


def _encode_and_partition(
    batches: Iterator[pa.RecordBatch],
    fits: list[FitRows],
    bundles: list[Bundles],
    bounds: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Encode each fit's rows as codes plus a label, and hash-partition them across the tasks within its `bounds`."""
    for block in map(Block._make, coalesce_blocks(iter_blocks(batches))):
        for fit_no, fit in enumerate(fits):
            _, labels, bins = fit.binned(block)
            rows, copies, hashes = _deduplicate_rows(
                np.column_stack([bundles[fit_no].encode(bins), labels.astype(np.uint8)])
            )
            task_ids, offsets = np.unique(
                np.interp(hashes, (0, 1), bounds[fit_no : fit_no + 2]).astype(np.int32),
                True,
            )
            for task_id, *chunk in zip(
                task_ids, np.split(rows, offsets[1:]), np.split(copies, offsets[1:])
            ):
                yield pack((fit_no, *chunk)).append_column(
                    "task", pa.array([task_id], pa.int32())
                )


def _build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each fit's rows and yield blocks of (fit number, labels, duplicate counts, codes by bundle)."""
    chunks_by_fit = defaultdict(list)
    for fit_no, *chunk in unpack(batches):
        chunks_by_fit[fit_no].append(chunk)
    for fit_no, chunks in chunks_by_fit.items():
        rows, copies, _ = _deduplicate_rows(*map(np.concatenate, zip(*chunks)))
        block_count = math.ceil(len(rows) / _BLOCK_ROWS)
        for block_rows, block_copies in zip(
            np.array_split(rows, block_count), np.array_split(copies, block_count)
        ):
            yield pack(
                (
                    fit_no,
                    block_rows[:, -1].copy(),
                    block_copies,
                    block_rows[:, :-1].T.copy(),
                )
            )


def _compute_histograms(
    state: Iterator[tuple], bundles: list[Bundles], orders: dict[int, _PassSpec]
) -> Iterator[dict]:
    get_bin_mappings = cache(lambda fit_no: _map_codes_to_bins(bundles[fit_no]))
    for (fit_no, *arrays), cached_log_odds in state:
        router, histograms = TreeRouter(bundles[fit_no].columns(arrays[-1].T)), {}
        for model_no in cached_log_odds.keys() & orders.keys():
            spec, slots, row_indices, selected = (
                orders[model_no],
                _ROOT,
                None,
                [*arrays, cached_log_odds[model_no]],
            )
            if spec.depth:
                slot_by_node = np.full(len(spec.growing.left), -1)
                slot_by_node[spec.counted] = np.arange(len(spec.counted))
                end_nodes, positions = router.paths(spec.growing, 0, spec.depth)
                row_indices = np.flatnonzero(
                    gather(slot_by_node[end_nodes] >= 0, positions)
                )
                slots = gather(slot_by_node[end_nodes], gather(positions, row_indices))
                selected = [
                    array.take(row_indices, axis=-1, mode="clip") for array in selected
                ]
            labels, copies, codes, log_odds = selected
            log_odds = sum(
                (
                    router.values(tree, 0, spec.max_depth, row_indices)
                    for tree in spec.recent
                ),
                log_odds,
            )
            gradients = _gradients(labels, copies, log_odds)
            histograms[model_no] = _gradient_histogram(
                codes, gradients, slots, len(spec.counted), get_bin_mappings(fit_no)
            )
        yield histograms


def _init_block_state(block: tuple, base_log_odds: list[dict[int, float]]) -> tuple:
    fit_no, labels, *_ = block
    return block, {
        model_no: np.full(len(labels), base)
        for model_no, base in base_log_odds[fit_no].items()
    }


def _update_log_odds(
    state: Iterator[tuple], bundles: list[Bundles], recent: Broadcast
) -> Iterator[tuple]:
    """Update the log-odds from `recent`, which maps model numbers to (depth, trees), and drop all other models."""
    for block, cached_log_odds in state:
        fit_no, _, _, codes = block
        router, log_odds = TreeRouter(bundles[fit_no].columns(codes.T)), {}
        for model_no in cached_log_odds.keys() & recent.value.keys():
            depth, trees = recent.value[model_no]
            log_odds[model_no] = sum(
                (router.values(TreeNodes(*tree), 0, depth) for tree in trees),
                cached_log_odds[model_no],
            )
        if log_odds:
            yield block, log_odds


def _grow_models(
    initial_state: RDD, bundles: list[Bundles], models: Sequence[_BoostingState]
) -> None:
    """Grow the models level by level over an RDD of (block, log-odds by model) pairs."""

    def build_specs(tree_counts: list[int]) -> dict[int, _PassSpec]:
        return {
            model_no: _PassSpec(
                model.setting.max_depth,
                model.trees[count:],
                model.growing,
                model.depth,
                model.counted,
            )
            for model_no, (model, count) in enumerate(zip(models, tree_counts))
            if not model.is_finished
        }

    reduce_depth = max(math.ceil(math.log(initial_state.getNumPartitions(), FAN_IN)), 1)
    checkpoint_no = 0
    with ExitStack() as caches:
        while not all(model.is_finished for model in models):
            if checkpoint_no % CHECKPOINTS_PER_LINEAGE == 0:
                state, cached_tree_counts = initial_state, [0] * len(models)
            recent = {
                n: (spec.max_depth, list(map(tuple, spec.recent)))
                for n, spec in build_specs(cached_tree_counts).items()
            }
            state = state.mapPartitions(
                partial(
                    _update_log_odds,
                    bundles=bundles,
                    recent=state.context.broadcast(recent),
                )
            )
            cached_tree_counts, checkpoint_no = [
                len(model.trees) for model in models
            ], checkpoint_no + 1
            with caches.pop_all() as previous_caches:
                caches.callback(state.persist(StorageLevel.MEMORY_AND_DISK).unpersist)
                for _ in range(PASSES_PER_CHECKPOINT):
                    if pending := build_specs(cached_tree_counts):
                        histograms = state.mapPartitions(
                            partial(
                                _compute_histograms, bundles=bundles, orders=pending
                            )
                        )
                        for model_no, histogram in histograms.treeReduce(
                            add, reduce_depth
                        ).items():
                            models[model_no].grow(histogram)
                    # The first pass has cached the new log-odds, so the previous RDD can be unpersisted.
                    previous_caches.close()


def _fit_boosted_models(
    data: TrainingData, models: Sequence[_BoostingState], rows_per_task: int
) -> None:
    """Train all models from one binned, deduplicated copy of the rows per fit. A task holds rows of only a few fits."""

    def get_task_count(model_rows: int) -> int:
        cores = data.rows.sparkSession.sparkContext.defaultParallelism
        parallelism = min(cores, math.ceil(model_rows / _MIN_MODEL_ROWS_PER_TASK))
        return parallelism * math.ceil(model_rows / rows_per_task / parallelism)

    def count_model_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[int]:
        return (
            len(labels) * len(base_log_odds[fit_no])
            for fit_no, labels, *_ in unpack(batches)
        )

    fits = list({id(model.fit): model.fit for model in models}.values())
    bundles = [Bundles.of(fit.bin_counts) for fit in fits]
    base_log_odds = [
        {model_no: m.base_log_odds for model_no, m in enumerate(models) if m.fit is fit}
        for fit in fits
    ]
    offsets = np.cumsum(
        [
            0,
            *(
                fit.label_counts.sum() * len(by_model)
                for fit, by_model in zip(fits, base_log_odds)
            ),
        ]
    )
    shuffle_partitions = get_task_count(offsets[-1])
    encode = partial(
        _encode_and_partition,
        fits=fits,
        bundles=bundles,
        bounds=offsets * shuffle_partitions / offsets[-1],
    )
    shuffled_df = data.blocks.mapInArrow(
        encode, "packed binary, task int"
    ).repartitionById(shuffle_partitions, "task")
    with cached(shuffled_df.mapInArrow(_build_blocks, PACKED_SCHEMA)) as blocks_df:
        task_count = get_task_count(
            reduce_partitions(
                blocks_df, count_model_rows, partition_count=shuffle_partitions
            )
        )
        packed_rdd = (
            blocks_df.coalesce(task_count)
            if task_count < shuffle_partitions
            else blocks_df
        ).rdd
        _grow_models(
            packed_rdd.map(
                lambda row: _init_block_state(pickle.loads(row.packed), base_log_odds)
            ),
            bundles,
            models,
        )


def fit_boosting(
    data: TrainingData,
    fits: Sequence[tuple[Boosting, int]],
    rows_per_task: int = MODEL_ROWS_PER_TASK,
) -> list[TreeClassifier]:
    """Fit one model for each (setting, held-out fold) pair."""

    def get_sample_key(setting: Boosting, held_out: int) -> tuple:
        return held_out, setting.max_fit_rows, setting.max_bins

    def get_model_key(setting: Boosting, held_out: int) -> tuple:
        return (
            setting.learning_rate,
            setting.max_depth,
            *get_sample_key(setting, held_out),
        )

    spark = data.rows.sparkSession
    keys = list({get_sample_key(*fit) for fit in fits})
    samples = dict(
        zip(
            keys,
            run_concurrently(spark, *(partial(data.fit_rows, *key) for key in keys)),
        )
    )
    largest_fits = {
        get_model_key(*fit): fit
        for fit in sorted(fits, key=lambda fit: fit[0].tree_count)
    }
    models = {
        model_key: _BoostingState(fit[0], samples[get_sample_key(*fit)])
        for model_key, fit in largest_fits.items()
    }
    _fit_boosted_models(data, list(models.values()), rows_per_task)
    return [
        models[get_model_key(setting, fold)].prefix(data.features, setting.tree_count)
        for setting, fold in fits
    ]
