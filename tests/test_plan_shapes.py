"""Tests for physical plan properties that determine how jobs scale on large and skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from loanloom.operators.metrics import compute_curve_points
from loanloom.operators.skew import join_lookup
from loanloom.plans.evaluation import confusion_matrices
from loanloom.plans.sampling import stratified_folds, stratified_split
from loanloom.plans.tracking import latest_model_objects
from loanloom.plans.validation import invalid_code_values


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def on_a_large_cluster(spark, as_if_large):
    """Disable AQE partition coalescing and automatic broadcast joins, which Spark applies to small inputs."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def max_partition_fraction(df, column):
    partition_sizes = (
        df.select(F.spark_partition_id().alias("task"), column)
        .toArrow()
        .to_pandas()
        .task.value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


@pytest.mark.parametrize("job", [stratified_split, stratified_folds])
def test_row_wise_plans_have_no_shuffle_or_python_udfs(spark, data_dir, plan_of, job):
    assert not re.search("Exchange|Python|Arrow", plan_of(job(spark, data_dir)))


@pytest.mark.parametrize("job", [invalid_code_values])
def test_raw_values_are_aggregated_before_parsing(spark, data_dir, plan_of, job):
    plan = plan_of(job(spark, data_dir))
    assert plan.index("partial_count") < plan.index("RLIKE")


@pytest.mark.usefixtures("on_a_large_cluster")
def test_curve_points_avoid_partition_skew_for_hot_key_with_clustered_scores(spark):
    predictions_df = spark.range(40_000).selectExpr(
        "if(id % 10 = 0, id, 1) AS model",
        "int(id % 2) AS target_bad",
        "1 AS prediction",
        "0.5 + id * 1e-12 AS prob_class_1",
    )
    assert (
        max_partition_fraction(
            compute_curve_points(predictions_df, ["model"]), "bad_so_far"
        )
        < 0.2
    )


@pytest.mark.usefixtures("on_a_large_cluster")
def test_lookup_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(40_000).selectExpr("id", "if(id % 10 = 0, id, 1) AS study")
    lookup_df = spark.range(40_000).selectExpr("id AS study", "-id AS baseline")
    assert (
        max_partition_fraction(
            join_lookup(skewed_df, lookup_df, ["study"], ["id"]), "baseline"
        )
        < 0.3
    )
