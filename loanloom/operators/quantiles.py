"""Exact order statistics without sorting a column or collecting its values in one task.

The first pass builds a histogram with buckets about 1% wide. Each later pass refines only the
buckets that contain a target rank, making them 4,096 times narrower, until each holds a single
distinct value. Two or three passes are typical and five always suffice. Every pass uses map-side
aggregation, and the size of its result is independent of the row count.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from loanloom.functions.sql import literal, literal_at, quoted
from loanloom.operators.columns import aggregate, cells

BUCKETS_PER_DOUBLING = 64
BUCKETS_PER_REFINEMENT = 4096
QUARTILES = (0.25, 0.5, 0.75)
# A double's exponent is always above -1100, so the bucket number preserves the value's sign.
_INITIAL_BUCKET_EXPR = f"coalesce(int(signum(value) * floor((log2(abs(value)) + 1100) * {BUCKETS_PER_DOUBLING})), 0)"


class Bucket(NamedTuple):
    """The minimum, maximum and count of the values in a histogram bucket."""

    low: float
    high: float
    size: int


class _RankSearch(NamedTuple):
    """Search state for a target value: its column, its bucket and its rank within that bucket."""

    column: str
    bucket: Bucket
    rank: int


def _collect_bucket_stats(
    long_df: DataFrame, bucket_expr: str, group_cols: Sequence[str] = ()
) -> list[Row]:
    finite_df = long_df.filter("abs(value) < double('inf')").selectExpr(
        "*", f"{bucket_expr} AS bucket_no"
    )
    keys = [*group_cols, "position", "bucket_no"]
    return aggregate(
        finite_df, keys, low="min(value)", high="max(value)", size="count(*)"
    ).collect()


def _buckets(
    long_df: DataFrame, bucket_expr: str, column_count: int
) -> list[list[Bucket]]:
    histograms = [[] for _ in range(column_count)]
    for position, _, low, high, size in _collect_bucket_stats(long_df, bucket_expr):
        histograms[position].append(Bucket(low, high, size))
    return [sorted(histogram) for histogram in histograms]


def _locate_rank(column: str, histogram: Sequence[Bucket], rank: int) -> _RankSearch:
    start_ranks = [0, *accumulate(bucket.size for bucket in histogram)]
    index = bisect_right(start_ranks, rank) - 1
    return _RankSearch(column, histogram[index], rank - start_ranks[index])


def _try_resolve_value(search: _RankSearch) -> float | None:
    low, high, size = search.bucket
    if low == high or search.rank == 0:
        return low
    return high if search.rank == size - 1 else None


class Distribution:
    """Distribution of the finite values of columns or named SQL expressions. The constructor runs the first pass."""

    def __init__(self, df: DataFrame, columns: Iterable[str] | Mapping[str, str]):
        self._df = df
        self._expressions = (
            dict(columns)
            if isinstance(columns, Mapping)
            else {c: quoted(c) for c in columns}
        )
        histograms = _buckets(
            cells(df, self._expressions.values()),
            _INITIAL_BUCKET_EXPR,
            len(self._expressions),
        )
        self.histograms = dict(zip(self._expressions, histograms))

    def count(self, column: str) -> int:
        """Return the number of finite values in the column."""
        return sum(bucket.size for bucket in self.histograms[column])

    def at_ranks(
        self, ranks: Mapping[str, Iterable[int]]
    ) -> dict[tuple[str, int], float]:
        """Return the values at the given zero-based ascending ranks, keyed by column and rank."""
        searches = {
            (column, rank): _locate_rank(column, self.histograms[column], rank)
            for column, target_ranks in ranks.items()
            for rank in target_ranks
        }
        while unresolved := {
            key: search
            for key, search in searches.items()
            if _try_resolve_value(search) is None
        }:
            refined = self._zoom(
                sorted(
                    {(search.column, search.bucket) for search in unresolved.values()}
                )
            )
            for key, (column, bucket, rank) in unresolved.items():
                searches[key] = _locate_rank(column, refined[column, bucket], rank)
        return {key: _try_resolve_value(search) for key, search in searches.items()}

    def quantiles(self, shares: Sequence[float]) -> dict[str, list[float]]:
        """Compute exact, linearly interpolated quantiles for each column that has finite values."""
        fractional_ranks = {
            column: [probability * (self.count(column) - 1) for probability in shares]
            for column, histogram in self.histograms.items()
            if histogram
        }
        values = self.at_ranks(
            {
                column: {*map(math.floor, ranks), *map(math.ceil, ranks)}
                for column, ranks in fractional_ranks.items()
            }
        )

        def interpolate(column: str, rank: float) -> float:
            lower = values[column, math.floor(rank)]
            upper = values[column, math.ceil(rank)]
            return lower + (upper - lower) * (rank - math.floor(rank))

        return {
            column: [interpolate(column, rank) for rank in ranks]
            for column, ranks in fractional_ranks.items()
        }

    def _zoom(
        self, targets: list[tuple[str, Bucket]]
    ) -> dict[tuple[str, Bucket], list[Bucket]]:
        in_bucket_exprs = [
            f"if({value} >= {literal(bucket.low)} AND {value} <= {literal(bucket.high)}, {value}, NULL)"
            for value, bucket in (
                (f"double({self._expressions[column]})", bucket)
                for column, bucket in targets
            )
        ]
        low, high, size = (
            literal_at(stats, "position")
            for stats in zip(*(bucket for _, bucket in targets))
        )
        sub_bucket_expr = (
            f"floor((value - {low}) / ({high} - {low}) * {BUCKETS_PER_REFINEMENT})"
        )
        bucket_expr = (
            f"if({size} <= {BUCKETS_PER_REFINEMENT}, value, {sub_bucket_expr})"
        )
        return dict(
            zip(
                targets,
                _buckets(cells(self._df, in_bucket_exprs), bucket_expr, len(targets)),
            )
        )


class GroupedHistograms:
    """First-pass `Distribution` histograms grouped by a low-cardinality `group_col`, such as the fold number."""

    def __init__(self, df: DataFrame, columns: Sequence[str], group_col: str):
        self._buckets = [defaultdict(dict) for _ in columns]
        long_df = cells(df, map(quoted, columns), [group_col])
        for group, position, bucket_no, *stats in _collect_bucket_stats(
            long_df, _INITIAL_BUCKET_EXPR, [group_col]
        ):
            self._buckets[position][bucket_no][group] = Bucket(*stats)

    def without(self, excluded_group: int) -> list[list[Bucket]]:
        """Return each column's histogram merged across all groups except `excluded_group`."""
        histograms = [[] for _ in self._buckets]
        for histogram, buckets in zip(histograms, self._buckets):
            for by_group in buckets.values():
                if included := [
                    bucket
                    for group, bucket in by_group.items()
                    if group != excluded_group
                ]:
                    lows, highs, sizes = zip(*included)
                    histogram.append(Bucket(min(lows), max(highs), sum(sizes)))
        return [sorted(histogram) for histogram in histograms]


def quantiles(
    df: DataFrame, columns: Sequence[str], shares: Sequence[float]
) -> dict[str, list[float]]:
    """Compute exact, linearly interpolated quantiles, omitting columns with no finite values."""
    return Distribution(df, columns).quantiles(shares) if columns else {}


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute exact medians, omitting columns with no finite values."""
    return {
        column: median for column, (median,) in quantiles(df, columns, [0.5]).items()
    }
