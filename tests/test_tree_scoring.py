"""Test that tree scoring deduplicates rows with identical binned features."""

import numpy as np
import pyarrow as pa

from loanloom.models import trees
from loanloom.models.equal_rows import EqualRows
from tests.support import collect_sorted_rows
from tests.test_router import make_random_tree


def test_groups_only_identical_rows():
    rows = np.random.default_rng(0).integers(0, 2, (5000, 11), np.uint8)
    groups = EqualRows.of(rows)
    np.testing.assert_array_equal(rows[groups.firsts][groups.set_of_row], rows)
    assert len(groups.firsts) == len(np.unique(rows, axis=0))


def test_rows_are_deduplicated_across_batches_before_tree_traversal(spark, monkeypatch):
    feature_names = list("abcdef")
    tree = make_random_tree(900)
    root = np.zeros(1, np.intp)
    model = trees.TreeClassifier(
        feature_names, [[1.0, 2.0, 3.0, 4.0]] * 6, 30, [0.0] * 6, None, root, tree
    )
    matrix = np.random.default_rng(0).random((45_000, 6))
    matrix[matrix > 0.5] = np.nan
    (leaf_ids,) = trees.traverse_trees(
        tree, trees.to_bins(matrix, model.thresholds), root, 30
    )

    traversal_count = spark.sparkContext.accumulator(0)
    original_walk_on = trees.walk_on
    monkeypatch.setattr(
        trees,
        "walk_on",
        lambda *args: traversal_count.add(len(args[2])) or original_walk_on(*args),
    )
    monkeypatch.setattr(trees, "ROWS_SCORED_AT_ONCE", 30_000)
    columns = {
        name: pa.array(column, from_pandas=True)
        for name, column in zip(feature_names, matrix.T)
    }
    df = spark.createDataFrame(
        pa.table({"id": range(len(matrix))} | columns)
    ).repartition(1)
    assert collect_sorted_rows(
        model.transform(df).select("id", "prob_class_1")
    ) == list(enumerate(tree.value[leaf_ids]))
    assert traversal_count.value == 2 * 2**6
