"""Queries for model versions in an artefact store listing, with keys of the form models/EXPERIMENT/VERSION/FILE."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.operators.columns import aggregate
from loanloom.operators.skew import add_row_numbers

_IS_MODEL_FILE = "endswith(object_key, '/model.bin')"


def _parse_object_keys(objects_df: DataFrame) -> DataFrame:
    parsed_df = objects_df.filter("startswith(object_key, 'models/')").selectExpr(
        "*",
        "regexp_extract(object_key, '^models/([^/]+)/') AS experiment_name",
        "regexp_extract(object_key, '^models/[^/]+/([^/]+)/') AS version_name",
    )
    return parsed_df.filter("experiment_name != ''")


def get_model_versions(objects_df: DataFrame) -> DataFrame:
    """Return each experiment's versions with their sizes, ranked by name in descending order."""
    versions_df = aggregate(
        _parse_object_keys(objects_df).filter("version_name != ''"),
        ["experiment_name", "version_name"],
        object_count="count(*)",
        total_bytes="sum(size_bytes)",
        has_model=f"bool_or({_IS_MODEL_FILE})",
    )
    return add_row_numbers(
        versions_df, ["experiment_name"], [F.desc("version_name")], "rank_no"
    ).selectExpr(
        "experiment_name",
        "version_name",
        "int(rank_no) AS rank_no",
        "object_count",
        "total_bytes",
        "has_model",
    )


def get_latest_model_files(objects_df: DataFrame) -> DataFrame:
    """Return the completed model file with the greatest object key for each experiment."""
    latest_df = aggregate(
        _parse_object_keys(objects_df.filter(_IS_MODEL_FILE)),
        ["experiment_name"],
        file="max(struct(object_key, size_bytes, modified_at))",
        model_count="count(*)",
    )
    return latest_df.select("experiment_name", "file.*", "model_count")
