"""Depth-first ordering of messages in reply trees of any size.

A message's position is its parent's position plus one, plus the subtree sizes of its earlier
siblings. Threads that fit in one task are ordered in two linear passes. Larger threads use pointer
doubling, where the number of joins is logarithmic in the thread depth.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.operators.skew import join_lookup, add_running_totals
from loanloom.runtime import materialize

MAX_MESSAGES_PER_TASK = 50_000
_MESSAGE_KEY_COLS = ["thread", "number"]


def depth_first_positions(parents: list[int]) -> list[int]:
    """Return the preorder positions of messages 1, 2, ... Each parent must be an earlier message, or 0 for the root."""
    subtree_sizes = [1] * (len(parents) + 1)
    next_child_position = [1]
    positions = []
    for number in range(len(parents), 0, -1):
        subtree_sizes[parents[number - 1]] += subtree_sizes[number]
    for number, parent in enumerate(parents, 1):
        positions.append(next_child_position[parent])
        next_child_position.append(next_child_position[parent] + 1)
        next_child_position[parent] += subtree_sizes[number]
    return positions


def _order_within_tasks(tree: DataFrame) -> DataFrame:
    def compute_positions(parent_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(depth_first_positions, parent_lists.to_pylist()), pa.list_(pa.int64())
        )

    threads = tree.groupBy("thread").agg(
        F.sort_array(F.collect_list(F.struct("number", "parent"))).alias("messages")
    )
    exploded = threads.select(
        "thread",
        F.posexplode(
            F.arrow_udf(compute_positions, "array<bigint>")("messages.parent")
        ),
    )
    return exploded.selectExpr("thread", "bigint(pos + 1) AS number", "col AS position")


def _lookup_ancestor_values(ancestors: DataFrame, values: DataFrame) -> DataFrame:
    """For each message in `ancestors`, look up its ancestor's value in the third column of `values`."""
    ancestor_values = values.toDF("thread", "ancestor", "found")
    joined = join_lookup(ancestors, ancestor_values, ["thread", "ancestor"], ["number"])
    return joined.select(*_MESSAGE_KEY_COLS, "found").toDF(*values.columns)


def _sum_by_message(values: DataFrame, increments: DataFrame) -> DataFrame:
    return materialize(
        values.union(increments)
        .groupBy(*_MESSAGE_KEY_COLS)
        .agg(F.sum("value").alias("value"))
    )


def _order_by_pointer_doubling(tree: DataFrame) -> DataFrame:
    jump_tables = []
    ancestors = materialize(
        tree.filter("parent > 0").selectExpr(*_MESSAGE_KEY_COLS, "parent AS ancestor")
    )
    while not ancestors.isEmpty():
        jump_tables.append(ancestors)
        ancestors = materialize(_lookup_ancestor_values(ancestors, ancestors))

    sizes = tree.selectExpr(*_MESSAGE_KEY_COLS, "1L AS value")
    for jump_table in jump_tables:
        sizes = _sum_by_message(
            sizes,
            sizes.join(jump_table, _MESSAGE_KEY_COLS).select(
                "thread", "ancestor", "value"
            ),
        )
    sibling_totals = add_running_totals(
        sizes.join(tree, _MESSAGE_KEY_COLS), ["thread", "parent"], ["number"], ["value"]
    )
    positions = materialize(
        sibling_totals.selectExpr(
            *_MESSAGE_KEY_COLS, "value_so_far - value + 1 AS value"
        )
    )
    for jump_table in jump_tables:
        positions = _sum_by_message(
            positions, _lookup_ancestor_values(jump_table, positions)
        )
    return positions.withColumnRenamed("value", "position")


def compute_reply_positions(
    tree: DataFrame, max_messages_per_task: int = MAX_MESSAGES_PER_TASK
) -> DataFrame:
    """Return (thread, number, position) for rows of (thread, number, parent, thread_size). Numbering is 1-based."""
    fits_in_task = F.col("thread_size") <= max_messages_per_task
    small = _order_within_tasks(tree.filter(fits_in_task))
    large = tree.filter(~fits_in_task).select(*_MESSAGE_KEY_COLS, "parent")
    return small if large.isEmpty() else small.union(_order_by_pointer_doubling(large))
