"""Feature attributions that explain a model's score for each application.

Shapley values use the entire input table as their background dataset. They are exact but need no
cross join: one pass aggregates the background into a model-sized summary, and a second pass
explains each row against that summary.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanloom.fields import FEATURES, ID_COL, SEED
from loanloom.functions.sql import array_of, literal, quoted
from loanloom.models.classifier import apply_matrix_udf, standardise
from loanloom.models.stored import LeafModel, LinearTerms
from loanloom.operators.columns import aggregate, get_existing_columns
from loanloom.operators.partials import as_doubles, to_matrix
from loanloom.operators.sampling import sample_distinct_keys

PERTURBATION_COUNT = 256
_PERTURBATIONS_PER_BATCH = 32_768
_PATTERN_PAIRS_PER_BATCH = 1 << 20


def linear_contributions(
    valid_df: DataFrame, model: LinearTerms, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return `base_value` (the mean log-odds) and each feature's additive contribution. Scans `valid_df` twice."""
    effect_exprs = {
        name: model.effect_of(name) for name in get_existing_columns(valid_df, features)
    }
    means = aggregate(
        valid_df,
        [],
        **{name: f"coalesce(avg({sql}), 0D)" for name, sql in effect_exprs.items()},
    ).first()
    return valid_df.selectExpr(
        ID_COL,
        f"{literal(model.intercept + math.fsum(means))} AS base_value",
        *(
            f"{sql} - {literal(means[name])} AS {quoted(name)}"
            for name, sql in effect_exprs.items()
        ),
    )


def _iter_failure_patterns(
    model: LeafModel, matrix: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each row's failure bitmask per leaf: bit j is set if the row fails the leaf's j-th condition."""
    failure_masks = [~condition for condition in model.conditions(matrix)]
    for path in model.paths:
        pattern = np.zeros(len(matrix), np.min_scalar_type(2 ** len(path) - 1))
        for condition_no in reversed(path):
            pattern += pattern + failure_masks[condition_no]
        yield pattern


def _compute_background_distribution(
    imputed_df: DataFrame, model: LeafModel
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return, per leaf, the observed failure patterns in ascending order and their relative frequencies."""

    def count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            patterns = _iter_failure_patterns(model, to_matrix(batch.columns))
            distinct, counts = zip(
                *(
                    np.unique(pattern.astype(np.int64), return_counts=True)
                    for pattern in patterns
                )
            )
            leaf_ids = np.arange(len(distinct)).repeat(list(map(len, distinct)))
            yield pa.record_batch(
                {
                    "leaf": leaf_ids,
                    "pattern": np.concatenate(distinct),
                    "rows": np.concatenate(counts),
                }
            )

    if not model.paths:
        return []
    counts_df = imputed_df.selectExpr(*as_doubles(model.features)).mapInArrow(
        count_patterns, "leaf long, pattern long, rows long"
    )
    totals = aggregate(counts_df, ["leaf", "pattern"], rows="sum(rows)").toArrow()
    leaf_ids, patterns, row_counts = map(
        np.asarray, totals.sort_by([("leaf", "ascending"), ("pattern", "ascending")])
    )
    offsets = leaf_ids.searchsorted(np.arange(1, len(model.paths)))
    return list(
        zip(
            np.split(patterns, offsets),
            np.split(row_counts / row_counts[leaf_ids == 0].sum(), offsets),
        )
    )


def _shapley_weights(size: int) -> np.ndarray:
    """Return Shapley weights: [a, b] applies to each of a conditions only one row meets, given b only the other meets."""
    return np.array(
        [
            [1 / (a * math.comb(a + b, a)) if a else 0.0 for b in range(size + 1)]
            for a in range(size + 1)
        ]
    )


def _leaf_shapley_values(
    patterns: np.ndarray, freqs: np.ndarray, path_length: int, weights: np.ndarray
) -> np.ndarray:
    """Compute the Shapley values for reaching a leaf, per condition and pattern, against the background distribution.

    A hybrid of two rows reaches the leaf if no condition fails in both rows, and it takes each condition
    that fails in one of them from the other (Lundberg et al. 2020).
    """
    fail_bits = (patterns[:, None] >> np.arange(path_length) & 1).astype(float)
    fail_counts = np.bitwise_count(patterns)
    values = []
    for batch in np.array_split(
        np.arange(len(patterns)), 1 + len(patterns) ** 2 // _PATTERN_PAIRS_PER_BATCH
    ):
        pair_freqs = (patterns[batch, None] & patterns == 0) * freqs
        positive = (
            pair_freqs * weights[fail_counts, fail_counts[batch, None]]
        ) @ fail_bits
        negative = (pair_freqs * weights[fail_counts[batch, None], fail_counts]).sum(
            axis=1, keepdims=True
        ) * fail_bits[batch]
        values.append(positive - negative)
    return np.vstack(values).T


def tree_contributions(imputed_df: DataFrame, model: LeafModel) -> DataFrame:
    """Return `base_value` and each feature's exact Shapley value, in leaf value units. Scans `imputed_df` twice."""
    background = _compute_background_distribution(imputed_df, model)
    weights = _shapley_weights(len(model.features))

    def explain(matrix: np.ndarray) -> np.ndarray:
        values = np.zeros((len(model.features), len(matrix)))
        leaves = zip(
            _iter_failure_patterns(model, matrix), model.paths, model.values, background
        )
        for pattern, path, value, (observed, freqs) in leaves:
            indices = (
                pattern.astype(np.intp)
                if len(observed) == 2 ** len(path)
                else observed.searchsorted(pattern)
            )
            for condition_no, by_pattern in zip(
                path, value * _leaf_shapley_values(observed, freqs, len(path), weights)
            ):
                values[model.intervals[condition_no].feature] += by_pattern.take(
                    indices
                )
        return values.T

    base_value = math.fsum(
        value * freqs[observed == 0].sum()
        for value, (observed, freqs) in zip(model.values, background)
    )
    explained_df = imputed_df.select(
        ID_COL,
        apply_matrix_udf(explain, model.features, model.features).alias("shapley"),
    )
    return explained_df.selectExpr(
        ID_COL, f"{literal(base_value)} AS base_value", "shapley.*"
    )


def local_surrogates(
    imputed_df: DataFrame,
    predict_proba: Callable[[np.ndarray], np.ndarray],
    features: Sequence[str],
    variation_count: int = PERTURBATION_COUNT,
    top_k: int = 10,
    seed: int = SEED,
    varied_probability: (
        Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray] | None
    ) = None,
) -> DataFrame:
    """Explain any model by fitting a weighted linear surrogate to perturbations of each row (LIME, Ribeiro et al. 2016).

    A perturbation keeps a random subset of the row's features and takes the rest from a random
    background application. Each feature's column holds how much keeping the row's own value adds to the
    probability of a bad loan. These effects plus `intercept` sum to `local_prediction`, `fit_r2` is the
    surrogate's goodness of fit, and `top_features` lists the features with the largest effects. All rows
    share the same masks and background rows, so the regression is solved once and applied to each row as
    a matrix product. Pass `varied_probability` if the model can score perturbations without materialising them.
    """
    pair_count = variation_count // 2
    sampled_rows = (
        sample_distinct_keys(imputed_df, pair_count, seed)
        .selectExpr("draw_no", *as_doubles(features))
        .collect()
    )
    background = np.resize(
        np.array([row[1:] for row in sorted(sampled_rows)], float),
        (pair_count, len(features)),
    )
    # Use each background row with both a mask and its complement, which cancels that row's own baseline risk.
    random_masks = np.random.default_rng(seed).random(background.shape) < 0.5
    keep_masks = np.vstack([np.ones(len(features), bool), random_masks, ~random_masks])
    background = np.vstack([np.zeros(len(features)), background, background])
    kernel_weights = np.exp(-(~keep_masks).sum(axis=1) / (2 * 0.75**2 * len(features)))
    # The replacement values get their own coefficients, which removes most of the noise from the effects.
    replacements = ~keep_masks * standardise(
        background, background[1:].mean(axis=0), background[1:].std(axis=0)
    )
    design = np.column_stack([np.ones(len(keep_masks)), keep_masks, replacements])
    ridge = np.diag([0.0, *[1.0] * 2 * len(features)])
    regression = np.linalg.solve(
        design.T * kernel_weights @ design + ridge, design.T * kernel_weights
    )

    def score_perturbations(rows: np.ndarray) -> np.ndarray:
        if varied_probability:
            return varied_probability(rows, keep_masks, background)
        perturbations = np.where(
            keep_masks.T[:, None, :], rows.T[:, :, None], background.T[:, None, :]
        )
        return predict_proba(
            np.ascontiguousarray(perturbations).reshape(len(features), -1).T
        ).reshape(len(rows), -1)

    def explain_batch(rows: np.ndarray) -> np.ndarray:
        probs = score_perturbations(rows)
        coefficients = probs @ regression.T
        ss_residual = (probs - coefficients @ design.T) ** 2 @ kernel_weights
        ss_total = (
            probs - np.average(probs, 1, kernel_weights, keepdims=True)
        ) ** 2 @ kernel_weights
        effects = coefficients[:, : 1 + len(features)]
        return np.column_stack(
            [
                probs[:, 0],
                effects.sum(axis=1),
                1 - ss_residual / ss_total.clip(1e-18),
                effects,
            ]
        )

    def explain(matrix: np.ndarray) -> np.ndarray:
        batch_size = 1 + _PERTURBATIONS_PER_BATCH // len(keep_masks)
        return np.vstack(
            [
                explain_batch(matrix[start : start + batch_size])
                for start in range(0, len(matrix), batch_size)
            ]
        )

    output_fields = [
        "prob_class_1",
        "local_prediction",
        "fit_r2",
        "intercept",
        *features,
    ]
    explained_df = imputed_df.select(
        ID_COL, apply_matrix_udf(explain, features, output_fields).alias("line")
    ).select(ID_COL, "line.*")
    ranked_expr = f"sort_array({array_of(f'struct(-abs({quoted(n)}) AS size, {literal(n)} AS name)' for n in features)})"
    return explained_df.selectExpr(
        "*", f"array_join(slice({ranked_expr}.name, 1, {top_k}), ',') AS top_features"
    )
