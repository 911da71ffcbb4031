"""Estimate drift from a compact saved profile without rescanning the reference data."""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from loanloom.operators.columns import value_counts
from loanloom.operators.drift import compute_ks_distances
from loanloom.operators.sketches import estimate_quantiles
from loanloom.operators.steps import Step
from loanloom.runtime import materialize, create_small_table


@dataclass(frozen=True)
class ReferenceProfile(Step):
    """Evenly spaced quantiles that approximate each feature's reference distribution.

    With n quantiles, the maximum CDF error is about 1 / n, regardless of how many values
    are tied.
    """

    quantiles: dict[str, list[float]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], quantile_count: int = 500
    ) -> "ReferenceProfile":
        """Estimate `quantile_count` quantiles per column in one pass, skipping columns with no values."""
        probabilities = [
            (index + 0.5) / quantile_count for index in range(quantile_count)
        ]
        estimates = estimate_quantiles(
            df, columns, probabilities, rank_error=0.5 / quantile_count
        )
        return cls({name: estimate.quantiles for name, estimate in estimates.items()})

    def transform(self, df: DataFrame) -> DataFrame:
        """Bucketize the profiled columns, with one bucket per quantile and per interval between quantiles."""
        if not self.quantiles:
            return df
        output_to_input_col = {f"_{name}_cell": name for name in self.quantiles}
        splits = [self._splits(name) for name in self.quantiles]
        bucketizer = Bucketizer(
            splitsArray=splits,
            inputCols=list(self.quantiles),
            outputCols=list(output_to_input_col),
        )
        return (
            bucketizer.transform(df)
            .drop(*self.quantiles)
            .withColumnsRenamed(output_to_input_col)
        )

    def ks_estimates(self, current: DataFrame, groups: Sequence[str]) -> DataFrame:
        """Estimate each group's Kolmogorov-Smirnov distance from the profile, shuffling only bucket counts."""
        reference_counts = [
            (name, float(bisect_right(splits, value) - 1), weight)
            for name, splits in ((name, self._splits(name)) for name in self.quantiles)
            for value, weight in Counter(self.quantiles[name]).items()
        ]
        distances_df = compute_ks_distances(
            create_small_table(
                current.sparkSession,
                reference_counts,
                "feature_name string, value double, row_count bigint",
            ),
            materialize(
                value_counts(self.transform(current), list(self.quantiles), groups)
            ),
            groups,
        )
        return distances_df.selectExpr(
            *groups, "feature_name", "current_count", "ks_statistic AS ks_estimate"
        )

    def _splits(self, name: str) -> list[float]:
        quantiles = self.quantiles[name]
        return sorted(
            {
                -math.inf,
                *quantiles,
                *(math.nextafter(quantile, math.inf) for quantile in quantiles),
                math.inf,
            }
        )
