"""Export trained classifiers to the model tables read by the scoring, explanation and streaming jobs."""

import math
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from loanloom.models.linear import LinearClassifier
from loanloom.models.stored import INTERCEPT, LeafModel, LinearTerms, Term
from loanloom.models.trees import TreeClassifier
from loanloom.runtime import create_small_table
from loanloom.sources.tables import get_table_schema


def to_linear_terms(
    model: LinearClassifier, name: str, fill_values: Mapping[str, float]
) -> LinearTerms:
    """Convert a linear model to terms, folding its scaling and calibration into the weights."""
    weights = [
        model.slope * coefficient / stddev if stddev else 0.0
        for coefficient, stddev in zip(model.coefficients, model.deviations)
    ]
    shift = math.fsum(weight * mean for weight, mean in zip(weights, model.means))
    terms = [(INTERCEPT, model.offset + model.slope * model.intercept - shift, 1.0)]
    terms += [
        (field, weight, fill_values.get(field, 0.0))
        for field, weight in zip(model.features, weights)
    ]
    return LinearTerms(
        name,
        [Term(field, None, weight, fill_value) for field, weight, fill_value in terms],
    )


def to_terms_df(
    spark: SparkSession,
    model: LinearClassifier,
    name: str,
    fill_values: Mapping[str, float],
) -> DataFrame:
    """Return the result of `to_linear_terms` as a DataFrame with the `model_terms` schema."""
    rows = [
        (term_id, name, *term)
        for term_id, term in enumerate(
            to_linear_terms(model, name, fill_values).terms, 1
        )
    ]
    return create_small_table(spark, rows, get_table_schema("model_terms"))


def _iter_leaf_paths(
    model: TreeClassifier, node: int, conditions: tuple = ()
) -> Iterator[tuple[float, list]]:
    """Yield the value of each leaf reachable from `node`, with the split conditions on its path."""
    feature, split_bin, left, value = (array[node].item() for array in model.nodes)
    if left == node:
        yield value, list(conditions)
    else:
        name = model.features[feature]
        threshold = model.thresholds[feature][split_bin]
        yield from _iter_leaf_paths(model, left, (*conditions, (name, threshold, True)))
        yield from _iter_leaf_paths(
            model, left + 1, (*conditions, (name, threshold, False))
        )


def to_leaf_model(model: TreeClassifier) -> LeafModel:
    """Flatten trees into leaves whose values sum to the log-odds (boosted trees) or the probability (forest)."""
    tree_weight = 1 / len(model.roots) if model.base_log_odds is None else 1.0
    leaves = [
        (tree_weight * value, path)
        for root in model.roots
        for value, path in _iter_leaf_paths(model, root)
    ]
    return LeafModel.of([(model.base_log_odds or 0.0, []), *leaves], model.features)


def to_leaves_df(spark: SparkSession, model: TreeClassifier) -> DataFrame:
    """Return boosted trees as a DataFrame with the `model_leaves` schema. Tree 0 holds the base log-odds."""
    if model.base_log_odds is None:
        raise ValueError(
            "A forest averages probabilities, which leaves in log-odds cannot express"
        )
    leaves = [(0, model.base_log_odds, [])]
    leaves += [
        (tree_no, *leaf)
        for tree_no, root in enumerate(model.roots, 1)
        for leaf in _iter_leaf_paths(model, root)
    ]
    return create_small_table(
        spark,
        [(leaf_id, *leaf) for leaf_id, leaf in enumerate(leaves, 1)],
        get_table_schema("model_leaves"),
    )
