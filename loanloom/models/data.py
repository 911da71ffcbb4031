"""Training data for the learners, stored as cached blocks of numpy arrays.

The learners fit many models at once. A fit is a setting plus its held-out fold, and one
pass over the blocks serves every fit of a cross-validated grid.
"""

import math
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from functools import partial
from threading import Lock
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanloom.fields import ID_COL, LABEL_COL, SEED
from loanloom.functions.randomness import random_bits
from loanloom.models.classifier import Classifier
from loanloom.models.trees import to_bins
from loanloom.operators.columns import require_columns
from loanloom.operators.partials import (
    PACKED_SCHEMA,
    as_doubles,
    pack,
    reduce_partitions,
    to_matrix,
    unpack,
)
from loanloom.operators.quantiles import Bucket, Distribution, GroupedHistograms
from loanloom.operators.scaling import compute_grouped_moments
from loanloom.runtime import cached, session_default

NO_FOLD = 0
MIN_ROWS_PER_TASK = 4_000
PILOT_ROWS_PER_LABEL = 25_000
HELD_OUT_SCORES_SCHEMA = f"setting_no int, {ID_COL} bigint, fold_no int, {LABEL_COL} int, prob_class_1 double"
# Dropping this many low bits makes a sampling key exactly representable as a double.
_SPARE_SAMPLE_KEY_BITS = 11
_LARGE_BLOCK_ROWS = 60_000
_SUBSET_ROWS_PER_TASK = 1_000_000
# Spark sees each block as a single row, so only a byte limit keeps an Arrow batch from holding too many blocks.
_ARROW_BATCH_LIMIT_CONF = "spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20)


class Block(NamedTuple):
    """A batch of training rows. `lots` holds each row's random sampling key, which is independent of partitioning."""

    ids: np.ndarray
    lots: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    matrix: np.ndarray


def batch_to_block(batch: pa.RecordBatch) -> Block:
    """Convert an Arrow batch with the schema of `TrainingData.rows` to a block."""
    return Block(
        *(column.to_numpy() for column in batch.columns[:4]),
        to_matrix(batch.columns[4:]),
    )


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Iterate over the blocks in a partition of `TrainingData.blocks`."""
    return (Block(*arrays) for arrays in unpack(batches))


def coalesce_blocks(
    blocks: Iterable[Sequence[np.ndarray]],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Concatenate consecutive blocks of row-aligned arrays into larger ones. Never yields an empty block."""
    buffer, row_count = [], 0
    for block in blocks:
        buffer.append(block)
        if (row_count := row_count + len(block[0])) >= _LARGE_BLOCK_ROWS:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, row_count = [], 0
    if row_count:
        yield tuple(map(np.concatenate, zip(*buffer)))


def stratified_sample_mask(block: Block, fractions: np.ndarray) -> np.ndarray:
    """Return a row mask for a stratified random sample, given the sampling fraction of each label."""
    return block.lots / 2.0**64 + 0.5 <= fractions[block.labels]


class CachedSubset(NamedTuple):
    """Cached blocks that hold only the rows and arrays needed by a series of passes."""

    blocks: DataFrame
    partition_count: int

    def sum(self, summarise: Callable[[tuple], object]):
        """Compute a fixed-size summary of each block and return their sum."""
        return reduce_partitions(
            self.blocks,
            lambda batches: map(summarise, unpack(batches)),
            partition_count=self.partition_count,
        )


class BinnedBlock(NamedTuple):
    """Training rows for the tree learners, with bin indices in place of feature values."""

    lots: np.ndarray
    labels: np.ndarray
    bins: np.ndarray


class FitRows(NamedTuple):
    """Selects the training rows for trees: those outside the held-out fold, up to a maximum sampling key per label."""

    held_out: int
    last_lots: np.ndarray
    label_counts: np.ndarray
    thresholds: list[np.ndarray]

    @property
    def bin_counts(self) -> np.ndarray:
        """The number of bins of each feature."""
        return np.array([len(edges) + 1 for edges in self.thresholds])

    def includes(self, block: Block) -> np.ndarray:
        """Return a mask of the block's rows that are used for fitting."""
        return (block.folds != self.held_out) & (
            block.lots <= self.last_lots[block.labels]
        )

    def binned(self, block: Block) -> BinnedBlock:
        """Filter a block to the rows used for fitting and bin their features."""
        mask = self.includes(block)
        return BinnedBlock(
            block.lots[mask],
            block.labels[mask],
            to_bins(block.matrix[mask], self.thresholds),
        )


def _compute_bin_thresholds(histogram: Sequence[Bucket], max_bins: int) -> np.ndarray:
    """Return thresholds between all buckets if there are at most `max_bins`, else between equal-frequency bins."""
    low, high, counts = np.array(histogram, dtype=float).reshape(-1, 3).T
    split_indices = np.arange(len(histogram) - 1)
    if len(histogram) > max_bins:
        quantile_indices = np.searchsorted(
            counts.cumsum(), counts.sum() * np.arange(1, max_bins) / max_bins
        )
        split_indices = np.intersect1d(split_indices, quantile_indices)
    return high[split_indices] / 2 + low[split_indices + 1] / 2


@dataclass(frozen=True)
class TrainingData:
    """Labelled rows with per-fold statistics. Create instances with `training_data`."""

    features: list[str]
    seed: int
    rows: DataFrame
    blocks: DataFrame
    partition_count: int
    # Count, mean and variance, by fold and by column; the label is the last column.
    fold_moments: np.ndarray
    _caches: ExitStack
    _shared: dict[Hashable, object] = field(default_factory=dict)
    _locks: dict[Hashable, Lock] = field(default_factory=dict)

    def _once(self, key: Hashable, factory: Callable):
        """Return the memoised result of `factory`, which runs once per key even when learners call concurrently."""
        with self._locks.setdefault(key, Lock()):
            if key not in self._shared:
                self._shared[key] = factory()
        return self._shared[key]

    @property
    def folds(self) -> list[int]:
        """The folds that can be held out, excluding any fold that contains every row of a label."""
        return [
            fold
            for fold in range(1, self.fold_moments.shape[1])
            if self.label_counts(fold).all()
        ]

    @property
    def has_both_labels(self) -> bool:
        """Whether both classes are present, as required for training."""
        return bool(self.label_counts().all())

    def label_counts(self, held_out: int = NO_FOLD) -> np.ndarray:
        """Return the counts of good and bad loans outside the held-out fold."""
        counts, means, _ = np.delete(self.fold_moments[:, :, -1], held_out, axis=1)
        return np.rint([counts @ (1 - means), counts @ means])

    def class_weights(self, held_out: int = NO_FOLD) -> np.ndarray:
        """Return balanced class weights for the good and bad loans outside the held-out fold."""
        counts = self.label_counts(held_out)
        return counts.sum() / (2 * counts)

    def scaling(self, held_out: int = NO_FOLD) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature's mean and population stddev (exactly 0 if constant) outside the held-out fold."""
        counts, means, variances = np.delete(
            self.fold_moments[:, :, :-1], held_out, axis=1
        )
        weights = counts / np.maximum(counts.sum(axis=0), 1)
        shift = np.take_along_axis(means, counts.argmax(axis=0, keepdims=True), axis=0)
        pooled_mean = shift[0] + (weights * (means - shift)).sum(axis=0)
        return pooled_mean, np.sqrt(
            (weights * (variances + (means - pooled_mean) ** 2)).sum(axis=0)
        )

    def fit_rows(self, held_out: int, max_rows: int | None, max_bins: int) -> FitRows:
        """Select the rows outside a fold, or a stratified sample of `max_rows`. Thresholds are fitted before sampling."""
        train_df = self.rows.filter(f"fold != {held_out}")
        histograms = self._once(
            "histograms",
            lambda: GroupedHistograms(self.rows, self.rows.columns[4:], "fold"),
        )
        thresholds = [
            _compute_bin_thresholds(histogram, max_bins)
            for histogram in histograms.without(held_out)
        ]
        counts = self.label_counts(held_out)
        if max_rows is None or counts.sum() <= max_rows:
            return FitRows(held_out, np.full(2, 2**63 - 1), counts, thresholds)

        positive_count = min(
            max(round(max_rows * counts[1] / counts.sum()), 1), max_rows - 1
        )
        quotas = {"0": max_rows - positive_count, "1": positive_count}
        key_exprs = {
            label: f"if(label = {label}, shiftright(lot, {_SPARE_SAMPLE_KEY_BITS}), NULL)"
            for label in quotas
        }
        cutoffs = Distribution(train_df, key_exprs).at_ranks(
            {label: [quota - 1] for label, quota in quotas.items()}
        )
        max_keys = [
            ((int(cutoffs[label, quota - 1]) + 1) << _SPARE_SAMPLE_KEY_BITS) - 1
            for label, quota in quotas.items()
        ]
        return FitRows(
            held_out, np.array(max_keys), np.array(list(quotas.values())), thresholds
        )

    def sample(self, size: int, held_out: int = NO_FOLD) -> np.ndarray:
        """Return the feature matrix of `size` random rows outside the held-out fold."""
        sample_table = (
            self.rows.filter(f"fold != {held_out}").orderBy("lot").limit(size).toArrow()
        )
        return to_matrix(
            [column.combine_chunks() for column in sample_table.columns[4:]]
        )

    def sum(self, summarise: Callable[[Block], object]):
        """Compute a fixed-size summary of each block and return their sum."""
        return reduce_partitions(
            self.blocks,
            lambda batches: map(summarise, iter_blocks(batches)),
            partition_count=self.partition_count,
        )

    @contextmanager
    def subset(
        self, select: Callable[[Block], Sequence[np.ndarray]], row_count: int
    ) -> Iterator[CachedSubset]:
        """Cache the arrays that `select` returns for each block. `row_count` estimates their total number of rows."""
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        task_count = min(
            self.partition_count,
            cores * math.ceil(row_count / (cores * _SUBSET_ROWS_PER_TASK)),
        )
        blocks_df = (
            self.blocks.coalesce(task_count)
            if task_count < self.partition_count
            else self.blocks
        )
        subset_df = blocks_df.mapInArrow(
            lambda batches: map(
                pack, coalesce_blocks(map(select, iter_blocks(batches)))
            ),
            PACKED_SCHEMA,
        )
        with cached(subset_df):
            yield CachedSubset(subset_df, task_count)

    def pilot_shares(self, held_out: int) -> np.ndarray:
        """The shares of the good and bad rows outside a fold that make about `PILOT_ROWS_PER_LABEL` of each."""
        return np.minimum(PILOT_ROWS_PER_LABEL / self.label_counts(held_out), 1)

    @property
    def pilot(self) -> CachedSubset:
        """The cached pilot sample, containing every row sampled under the `pilot_shares` of any fold."""
        fractions = np.max(
            [self.pilot_shares(fold) for fold in (NO_FOLD, *self.folds)], axis=0
        )

        def sample_block(block: Block) -> list[np.ndarray]:
            mask = stratified_sample_mask(block, fractions)
            return [array[mask] for array in block]

        return self._once(
            "pilot",
            lambda: self._caches.enter_context(
                self.subset(sample_block, 2 * PILOT_ROWS_PER_LABEL)
            ),
        )

    def score_folds(
        self, scorers: Mapping[int, Callable[[np.ndarray], Mapping[int, np.ndarray]]]
    ) -> DataFrame:
        """Score each fold with its scorer, returning rows of `HELD_OUT_SCORES_SCHEMA`.

        A scorer maps a feature matrix to probabilities keyed by setting number.
        """

        def filter_folds(block: Block) -> list[np.ndarray]:
            has_scorer = np.isin(block.folds, list(scorers))
            return [array[has_scorer] for array in block]

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in map(
                Block._make, coalesce_blocks(map(filter_folds, iter_blocks(batches)))
            ):
                for fold, scorer in scorers.items():
                    ids, _, labels, folds, matrix = (
                        array[block.folds == fold] for array in block
                    )
                    for setting_no, probs in scorer(matrix).items():
                        columns = [
                            np.full_like(folds, setting_no),
                            ids,
                            folds,
                            labels,
                            probs,
                        ]
                        yield pa.record_batch(
                            columns,
                            names=[
                                "setting_no",
                                ID_COL,
                                "fold_no",
                                LABEL_COL,
                                "prob_class_1",
                            ],
                        )

        return self.blocks.mapInArrow(score, HELD_OUT_SCORES_SCHEMA)

    def score_held_out(self, models: Mapping[tuple[int, int], Classifier]) -> DataFrame:
        """Return out-of-fold scores (`HELD_OUT_SCORES_SCHEMA`) for models keyed by (setting number, held-out fold)."""

        def score(matrix: np.ndarray, held_out: int) -> dict[int, np.ndarray]:
            return {
                setting_no: model.probability(matrix)
                for (setting_no, fold), model in models.items()
                if fold == held_out
            }

        return self.score_folds(
            {fold: partial(score, held_out=fold) for _, fold in models}
        )


@contextmanager
def training_data(
    df: DataFrame, features: Sequence[str], seed: int = SEED
) -> Iterator[TrainingData]:
    """Prepare labelled rows for the learners. An optional `fold_no` column enables cross-validation."""
    rows_df = require_columns(df, ID_COL, LABEL_COL, *features).selectExpr(
        f"bigint({ID_COL}) AS id",
        f"{random_bits(seed, 'training', ID_COL)} AS lot",
        f"int({LABEL_COL}) AS label",
        f"int({'fold_no' if 'fold_no' in df.columns else 1}) AS fold",
        *as_doubles(features),
    )
    columns = [*rows_df.columns[4:], "label"]
    moment_rows = compute_grouped_moments(rows_df, columns, ["fold"]).collect()
    fold_moments = np.zeros(
        (3, 1 + max((row.fold for row in moment_rows), default=1), len(columns))
    )
    for fold, name, *values in moment_rows:
        fold_moments[:, fold, columns.index(name)] = values

    partition_count = rows_df.rdd.getNumPartitions()
    cores = df.sparkSession.sparkContext.defaultParallelism
    min_partitions = min(
        cores, math.ceil(fold_moments[0, :, -1].sum() / MIN_ROWS_PER_TASK)
    )
    partitioned_df = (
        rows_df.repartition(min_partitions, "lot")
        if min_partitions > partition_count
        else rows_df
    )
    blocks_df = partitioned_df.mapInArrow(
        lambda batches: (pack(tuple(batch_to_block(batch))) for batch in batches),
        PACKED_SCHEMA,
    )
    with session_default(df.sparkSession, *_ARROW_BATCH_LIMIT_CONF), cached(
        blocks_df
    ), ExitStack() as caches:
        yield TrainingData(
            list(features),
            seed,
            rows_df,
            blocks_df,
            max(partition_count, min_partitions),
            fold_moments,
            caches,
        )
