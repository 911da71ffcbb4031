"""Models stored as tables of linear terms or boosted tree leaves."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from loanloom.fields import FEATURES
from loanloom.functions import arithmetic
from loanloom.functions.sql import literal, quoted, balanced_sum
from loanloom.models.classifier import apply_matrix_udf, sigmoid
from loanloom.operators.columns import get_existing_columns
from loanloom.runtime import collect_bounded

INTERCEPT = "intercept"
MAX_TERMS = 10_000
MAX_LEAVES = 5_000_000
_LEAF_BYTES_PER_BATCH = 16 << 20
_PERTURBED_BYTES_PER_BATCH = 16
_FEATURES_PER_TABLE = 5


class Term(NamedTuple):
    """A linear term: `weight` times a field's value, or times an indicator that it equals `code_value`."""

    field_name: str
    code_value: int | None
    weight: float
    fill_value: float


@dataclass(frozen=True)
class LinearTerms:
    """A stored linear model, compiled to one SQL expression so that scoring needs no join or Python UDF."""

    name: str
    terms: list[Term]

    @classmethod
    def load(cls, model_terms: DataFrame, name: str) -> "LinearTerms":
        """Load the named model from a table of terms. Raise `LookupError` if it is not found."""
        terms_df = model_terms.filter(f"model_name = {literal(name)}").select(
            "term_id", *Term._fields
        )
        rows = sorted(collect_bounded(terms_df, MAX_TERMS, "model terms"))
        if not rows:
            raise LookupError(f"Unknown model {name!r}")
        return cls(name, [Term(*row[1:]) for row in rows])

    def missing_fields(self, fields: Sequence[str]) -> list[str]:
        """Return the fields that the model references but that are not in `fields`."""
        return sorted({term.field_name for term in self.terms} - {INTERCEPT, *fields})

    @property
    def intercept(self) -> float:
        """The constant term of the log-odds."""
        return math.fsum(
            term.weight for term in self.terms if term.field_name == INTERCEPT
        )

    def effect_of(self, field: str) -> str:
        """Return a SQL expression for one field's contribution to the log-odds."""
        weights = defaultdict(lambda: defaultdict(float))
        for term in self.terms:
            if term.field_name == field:
                weights[term.fill_value][term.code_value] += term.weight
        contributions = []
        for fill_value, code_weights in weights.items():
            value_expr = f"coalesce({quoted(field)}, {literal(fill_value)})"
            if None in code_weights:
                contributions.append(
                    f"{literal(code_weights.pop(None))} * {value_expr}"
                )
            if code_weights:
                entries = ", ".join(
                    f"{literal(float(code))}, {literal(weight)}"
                    for code, weight in code_weights.items()
                )
                contributions.append(f"coalesce(map({entries})[{value_expr}], 0D)")
        return balanced_sum(contributions)

    def log_odds(self, fields: Sequence[str]) -> str:
        """Return a SQL expression for the log-odds over validated `fields`. Terms for other fields count as 0."""
        return balanced_sum([literal(self.intercept), *map(self.effect_of, fields)])

    def score(
        self,
        valid_df: DataFrame,
        threshold: float | None = None,
        features: Sequence[str] = FEATURES,
    ) -> DataFrame:
        """Add `prediction` and both class probabilities, plus `binary_prediction` if a threshold is given."""
        scored_df = valid_df.selectExpr(
            "*",
            f"{self.log_odds(get_existing_columns(valid_df, features))} AS _log_odds",
        )
        scored_df = scored_df.selectExpr(
            *map(quoted, valid_df.columns),
            "int(_log_odds > 0) AS prediction",
            f"{arithmetic.sigmoid('-_log_odds')} AS prob_class_0",
            f"{arithmetic.sigmoid('_log_odds')} AS prob_class_1",
        )
        return (
            scored_df
            if threshold is None
            else with_binary_prediction(scored_df, threshold)
        )


def with_binary_prediction(scored_df: DataFrame, threshold: float) -> DataFrame:
    """Add `binary_prediction`, which is 1 where the probability of a bad loan is at least the threshold."""
    return scored_df.selectExpr(
        "*", f"int(prob_class_1 >= {literal(float(threshold))}) AS binary_prediction"
    )


class Interval(NamedTuple):
    """The condition low < value <= high on the feature with index `feature`."""

    feature: int
    low: float
    high: float


def _conditions_to_intervals(
    conditions: Sequence, features: Sequence[str]
) -> list[Interval] | None:
    """Merge a leaf's conditions into one interval per feature. Return None if any condition can never hold."""
    bounds = defaultdict(lambda: (-math.inf, math.inf))
    for condition in conditions:
        name, threshold, is_upper_bound = condition or (None, None, None)
        if (
            name not in features
            or is_upper_bound is None
            or threshold is None
            or math.isnan(threshold)
        ):
            return None
        low, high = bounds[features.index(name)]
        bounds[features.index(name)] = (
            (low, min(high, threshold))
            if is_upper_bound
            else (max(low, threshold), high)
        )
    return [
        Interval(feature, low, high) for feature, (low, high) in sorted(bounds.items())
    ]


@dataclass(frozen=True)
class LeafModel:
    """Stored boosted trees. The log-odds are the summed values of the leaves whose conditions all hold.

    `paths` lists, per leaf, the indices of its conditions in `intervals`.
    """

    features: Sequence[str]
    intervals: list[Interval]
    paths: list[list[int]]
    values: list[float]

    @classmethod
    def load(
        cls, model_leaves: DataFrame, features: Sequence[str] = FEATURES
    ) -> "LeafModel":
        """Load the model from a table of leaves. Raise `LookupError` if the table is empty."""
        rows = sorted(
            collect_bounded(
                model_leaves.select("leaf_id", "leaf_value", "tests"),
                MAX_LEAVES,
                "leaves",
            )
        )
        if not rows:
            raise LookupError("The tree model has no leaves")
        return cls.of((row[1:] for row in rows), features)

    @classmethod
    def of(
        cls, leaves: Iterable[tuple[float, Sequence]], features: Sequence[str]
    ) -> "LeafModel":
        """Build a model from one (value, conditions) pair per leaf."""
        interval_ids, paths, values = {}, [], []
        for value, conditions in leaves:
            if (
                intervals := _conditions_to_intervals(conditions, features)
            ) is not None:
                paths.append(
                    [
                        interval_ids.setdefault(interval, len(interval_ids))
                        for interval in intervals
                    ]
                )
                values.append(value)
        return cls(features, list(interval_ids), paths, values)

    def conditions(self, matrix: np.ndarray) -> list[np.ndarray]:
        """Return one boolean row mask per distinct interval, since leaves share most of their conditions."""
        return [
            (matrix[:, feature] > low) & (matrix[:, feature] <= high)
            for feature, low, high in self.intervals
        ]

    @cached_property
    def _lookups(self) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
        """Bitmask lookup tables for scoring without tree traversal (QuickScorer, Lucchese et al. 2015).

        Each feature has its bin edges and, per bin, a bitmask of the leaves reachable from that bin.
        Each byte of a bitmask has a table of summed leaf values for its 256 bit patterns.
        """
        padded_leaf_count = 8 * (1 + len(self.values) // 8)
        lookups = []
        for feature in range(len(self.features)):
            feature_bounds = {
                index: bounds
                for index, (f, *bounds) in enumerate(self.intervals)
                if f == feature
            }
            # NaN sorts last and matches no interval, so missing values get their own bin.
            edges = np.unique([*feature_bounds.values(), [np.inf, np.nan]])
            is_reachable = np.ones((len(edges), padded_leaf_count), bool)
            for leaf, path in enumerate(self.paths):
                for low, high in (
                    feature_bounds[index] for index in path if index in feature_bounds
                ):
                    is_reachable[:, leaf] = (edges > low) & (edges <= high)
            lookups.append((edges, np.packbits(is_reachable, axis=1)))
        values = np.pad(self.values, (0, padded_leaf_count - len(self.values)))
        leaf_sums = values.reshape(-1, 8) @ np.unpackbits(
            np.arange(256, dtype=np.uint8)[None], axis=0
        )
        return lookups, leaf_sums

    def log_odds(self, matrix: np.ndarray) -> np.ndarray:
        """Return the log-odds of a bad loan for each row of a feature matrix."""
        lookups, leaf_sums = self._lookups
        if len(matrix) > (batch_size := 1 + _LEAF_BYTES_PER_BATCH // len(leaf_sums)):
            batches = np.split(matrix, range(batch_size, len(matrix), batch_size))
            return np.concatenate([self.log_odds(batch) for batch in batches])
        leaf_bits = np.full((len(matrix), len(leaf_sums)), 255, np.uint8)
        for (edges, masks), column in zip(lookups, matrix.T):
            leaf_bits &= masks.take(np.searchsorted(edges, column), axis=0)
        return sum(
            sum_table.take(patterns)
            for sum_table, patterns in zip(leaf_sums, np.ascontiguousarray(leaf_bits.T))
        )

    def probability(self, matrix: np.ndarray) -> np.ndarray:
        """Return the probability of a bad loan for each row of a feature matrix."""
        return sigmoid(self.log_odds(matrix))

    def varied_probability(
        self, rows: np.ndarray, keep_mask: np.ndarray, background: np.ndarray
    ) -> np.ndarray:
        """Return the `probability` per row and perturbation, taking features outside `keep_mask` from `background`.

        Perturbed rows are never materialised. Input and background rows are binned once. Each row's bitmasks
        are precombined for every subset of a small feature group, and each perturbation looks up its subset.
        """
        (lookups, leaf_sums), log_odds = self._lookups, np.zeros(
            (len(keep_mask), len(rows))
        )
        row_bins, bg_bins = (
            [edges.searchsorted(c) for (edges, _), c in zip(lookups, x.T)]
            for x in (rows, background)
        )
        feature_groups = np.array_split(
            np.arange(len(lookups)), math.ceil(len(lookups) / _FEATURES_PER_TABLE)
        )
        for offset in range(0, len(leaf_sums), _PERTURBED_BYTES_PER_BATCH):
            masks = [
                full_mask[:, offset : offset + _PERTURBED_BYTES_PER_BATCH]
                for _, full_mask in lookups
            ]
            bg_masks = np.where(
                keep_mask.T[:, :, None],
                255,
                [mask[bins] for mask, bins in zip(masks, bg_bins)],
            )
            leaf_bits = np.bitwise_and.reduce(bg_masks)[:, :, None].repeat(
                len(rows), axis=2
            )
            for features in feature_groups:
                subset_masks = np.full((1, *leaf_bits.shape[1:]), 255, np.uint8)
                for feature in features:
                    subset_masks = np.concatenate(
                        [
                            subset_masks,
                            subset_masks & masks[feature][row_bins[feature]].T.copy(),
                        ]
                    )
                leaf_bits &= subset_masks.take(
                    keep_mask[:, features] @ 2 ** np.arange(len(features)), axis=0
                )
            for sum_table, patterns in zip(
                leaf_sums[offset:], leaf_bits.swapaxes(0, 1)
            ):
                log_odds += sum_table.take(patterns, mode="clip")
        return sigmoid(np.ascontiguousarray(log_odds.T))

    def score(self, imputed_df: DataFrame) -> DataFrame:
        """Add `log_odds`, `prob_class_1` and `prediction`."""
        scored_df = imputed_df.withColumn(
            "log_odds", apply_matrix_udf(self.log_odds, self.features)
        )
        probability_expr = arithmetic.sigmoid("log_odds")
        return scored_df.selectExpr(
            "*",
            f"{probability_expr} AS prob_class_1",
            "int(log_odds > 0) AS prediction",
        )
