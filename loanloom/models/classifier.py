"""Base class and shared helpers for fitted classifiers."""

from abc import abstractmethod
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql import quoted
from loanloom.operators.columns import require_columns
from loanloom.operators.partials import to_matrix
from loanloom.operators.steps import Step


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 1 / (1 + np.exp(-np.maximum(log_odds, -700)))


def standardise(
    matrix: np.ndarray, means: Sequence[float], deviations: Sequence[float]
) -> np.ndarray:
    """Return z-scores, with 0 for missing values and constant features."""
    z_scores = (matrix - means) / np.where(np.array(deviations) > 0, deviations, np.inf)
    z_scores[np.isnan(z_scores)] = 0.0
    return z_scores


def apply_matrix_udf(
    func: Callable[[np.ndarray], np.ndarray],
    input_cols: Sequence[str],
    output_fields: Sequence[str] = (),
) -> Column:
    """Apply `func` to the feature matrix of each Arrow batch.

    `func` returns one double per row or, if `output_fields` is given, one column per field of the result struct.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        result = func(to_matrix(columns))
        return (
            pa.StructArray.from_arrays(list(result.T), list(output_fields))
            if output_fields
            else pa.array(result)
        )

    return_type = (
        ", ".join(f"{quoted(name)} double" for name in output_fields) or "double"
    )
    return F.arrow_udf(apply, return_type)(
        *(F.expr(f"double({quoted(name)})") for name in input_cols)
    )


class Classifier(Step):
    """A step that adds `prob_class_1`, the probability of a bad loan, computed from the columns in `features`."""

    features: list[str]

    @abstractmethod
    def probability(self, matrix: np.ndarray) -> np.ndarray:
        """Return the probability of a bad loan for each row of a matrix of `features`. NaN marks a missing value."""

    def transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, *self.features)
        return df.withColumn(
            "prob_class_1", apply_matrix_udf(self.probability, self.features)
        )
