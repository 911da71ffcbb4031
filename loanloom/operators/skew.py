"""Running totals, row numbers and lookup joins that stay balanced on skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.operators.columns import aggregate
from loanloom.runtime import is_small, materialize


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add an inclusive running total `<column>_so_far` and a group total `<column>_total` for each value column.

    `order_by` should have no ties within a group. A plain window sorts each group in a single
    task, so it is used only for small tables. Otherwise the table is range-partitioned into evenly
    sized slices, and each slice is offset by the sum of its group's preceding slices.
    """
    if group_cols and is_small(df):
        window = Window.partitionBy(*group_cols).orderBy(*order_by)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.select(
            "*",
            *(
                F.sum(column).over(running_window).alias(f"{column}_so_far")
                for column in value_cols
            ),
            *(
                F.sum(column).over(full_window).alias(f"{column}_total")
                for column in value_cols
            ),
        )

    # Range boundaries are sampled, so materialize the slices to keep them consistent across both reads.
    sliced_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    with_offsets_df = sliced_df.unionByName(
        _compute_slice_offsets(sliced_df, group_cols, value_cols),
        allowMissingColumns=True,
    )
    # Hash partitioning could assign several slices to the same task.
    with_offsets_df = with_offsets_df.repartitionById(
        max(len(sliced_df.inputFiles()), 1), "_slice"
    )
    window = Window.partitionBy(*group_cols, "_slice").orderBy(
        F.desc_nulls_last("_opens_slice"), *order_by
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals_df = with_offsets_df.select(
        *df.columns,
        "_opens_slice",
        *(
            F.sum(column).over(running_window).alias(f"{column}_so_far")
            for column in value_cols
        ),
        *(
            F.first(f"{column}_total").over(running_window).alias(f"{column}_total")
            for column in value_cols
        ),
    )
    return totals_df.filter("_opens_slice IS NULL").drop("_opens_slice")


def _compute_slice_offsets(
    sliced_df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per group and slice, with the sums of the preceding slices and the group totals."""
    slice_sums_df = aggregate(
        sliced_df,
        [*group_cols, "_slice"],
        **{column: f"sum({column})" for column in value_cols},
    )
    window = Window.partitionBy(*group_cols).orderBy("_slice")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return slice_sums_df.select(
        *group_cols,
        "_slice",
        F.lit(True).alias("_opens_slice"),
        *(F.sum(column).over(preceding_window).alias(column) for column in value_cols),
        *(
            F.sum(column).over(full_window).alias(f"{column}_total")
            for column in value_cols
        ),
    )


def add_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    count_col: str | None = None,
) -> DataFrame:
    """Add 1-based row numbers within each group, sorted by `order_by`, and optionally the group's row count."""
    numbered_df = add_running_totals(
        df.selectExpr("*", "1L AS _row"), group_cols, order_by, ["_row"]
    )
    renamed_df = numbered_df.withColumnsRenamed(
        {"_row_so_far": output_col, "_row_total": count_col or "_row_total"}
    )
    return renamed_df.drop("_row", "_row_total")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to a lookup table with few rows per key.

    A small lookup table is broadcast. Otherwise `df` is salted by the `spread_by` columns,
    and lookup rows are replicated once for each salt their key actually uses. `how` must be "inner"
    or any type of left join.
    """
    if is_small(lookup_df):
        return df.join(F.broadcast(lookup_df), [*join_keys], how)
    salt_count = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), F.lit(salt_count))
    )
    salted_lookup_df = (
        salted_df.select(*join_keys, "_salt").distinct().join(lookup_df, [*join_keys])
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "_salt"], how).drop("_salt")
