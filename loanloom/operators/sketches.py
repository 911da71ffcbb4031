"""Single-pass quantile and cardinality estimates using mergeable sketches.

Each sketch is tens of kilobytes, too large for one task to merge across a million partitions.
Sketches are therefore merged into `SHARD_COUNT` shards first, and only the shard results are combined.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from loanloom.functions.sql import array_of, literal, quoted
from loanloom.operators.columns import aggregate, cells, with_expressions
from loanloom.runtime import create_small_table

SHARD_COUNT = 128
_SHARD_EXPR = f"pmod(spark_partition_id(), {SHARD_COUNT})"


class QuantileEstimate(NamedTuple):
    """A column's exact non-null count and its approximate quantiles, taken from observed values."""

    value_count: int
    quantiles: list[float]


def estimate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
) -> dict[str, QuantileEstimate]:
    """Estimate quantiles for each column with non-null values, within a relative rank error of `rank_error`."""
    point_count = round(1 / rank_error)
    percentile_grid = ",".join(
        str((index + 0.5) / point_count) for index in range(point_count)
    )
    shards = aggregate(
        cells(df, map(quoted, columns))
        .filter("value IS NOT NULL")
        .selectExpr("*", f"{_SHARD_EXPR} AS lane"),
        ["position", "lane"],
        size="count(*)",
        points=f"percentile_approx(value, CAST(split('{percentile_grid}', ',') AS array<double>), {4 * point_count})",
    ).collect()

    estimates = {}
    for position in sorted({shard.position for shard in shards}):
        sizes, points = zip(
            *(
                (shard.size, shard.points)
                for shard in shards
                if shard.position == position
            )
        )
        order = np.argsort(points, axis=None)
        cdf = np.repeat(sizes, point_count)[order].cumsum() / (point_count * sum(sizes))
        estimates[columns[position]] = QuantileEstimate(
            sum(sizes), np.take(points, order[cdf.searchsorted(probabilities)]).tolist()
        )
    return estimates


def estimate_cardinalities(
    numeric_df: DataFrame, columns: Sequence[str], combined_name: str
) -> DataFrame:
    """Estimate distinct counts per column, and for whole rows as `combined_name`, with about 0.5% error."""
    hash_exprs = {
        name: f"if({quoted(name)} IS NULL, NULL, xxhash64({quoted(name)}))"
        for name in columns
    }
    # xxhash64 skips nulls, so rows with nulls in different columns could otherwise collide.
    row_values_sql = ", ".join(
        f"coalesce({quoted(name)}, double('nan'))" for name in columns
    )
    hash_exprs[combined_name] = f"xxhash64({row_values_sql})"
    sketches_expr = array_of(
        f"struct({literal(name)} AS field_name, count({value}) AS size, hll_sketch_agg({value}, 15) AS sketch)"
        for name, value in zip(hash_exprs, map(quoted, hash_exprs))
    )
    shards_df = aggregate(
        with_expressions(numeric_df, hash_exprs).selectExpr(
            "*", f"{_SHARD_EXPR} AS _lane"
        ),
        ["_lane"],
        fields=sketches_expr,
    )
    return aggregate(
        shards_df.selectExpr("inline(fields)").unionByName(
            _create_empty_shard(numeric_df, list(hash_exprs))
        ),
        ["field_name"],
        value_count="sum(size)",
        distinct_estimate="hll_sketch_estimate(hll_union_agg(sketch))",
    )


def _create_empty_shard(df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Create an empty shard so that every field has an output row even when the input is empty."""
    schema = "field_name string, size bigint, sketch binary"
    return create_small_table(
        df.sparkSession, [(name, 0, None) for name in field_names], schema
    )
