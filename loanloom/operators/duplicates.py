"""Detect and remove duplicate applicant records.

All operations are hash aggregations with a map-side combine, so even a record repeated in a third
of the rows is shuffled only once per input partition. All comparisons are null-safe.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanloom.fields import ID_COL, LABEL_COL
from loanloom.functions.sql import count_true, quoted
from loanloom.operators.columns import aggregate

_LABEL_CONDITIONS = {
    "bad": f"{LABEL_COL} = 1",
    "good": f"{LABEL_COL} = 0",
    "unlabelled": f"{LABEL_COL} IS NULL",
}


def deduplicate_keep_first(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on `columns`, keeping the smallest application id. Other columns are dropped."""
    return aggregate(df, columns, **{ID_COL: f"min({ID_COL})"}).selectExpr(
        ID_COL, *map(quoted, columns)
    )


def count_duplicates(
    df: DataFrame, columns: Sequence[str], likely_distinct: bool = False
) -> int:
    """Count duplicate rows by `columns`, excluding the first occurrence of each.

    With `likely_distinct`, an initial pass shuffles only row hashes. If any hash repeats, the
    column values are compared, so the count is exact either way.
    """
    if likely_distinct:
        hashes_df = df.selectExpr(
            f"xxhash64({', '.join(map(quoted, columns))}) AS row_hash"
        )
        if count_duplicates(hashes_df, ["row_hash"]) == 0:
            return 0
    counts_df = aggregate(df, columns, _copies="count(*)")
    return (
        aggregate(counts_df, [], surplus="coalesce(sum(_copies - 1), 0)")
        .first()
        .surplus
    )


def group_applicants(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Group by `features` and return the row count and smallest id for each label.

    `distinct_rows` is the number of distinct labels in the group, including null. `is_conflict`
    flags applicants labelled both good and bad.
    """
    grouped_df = aggregate(
        df,
        features,
        row_count="count(*)",
        **{
            f"{label}_rows": f"count_if({condition})"
            for label, condition in _LABEL_CONDITIONS.items()
        },
        **{
            f"first_{label}_id": f"min(if({condition}, {ID_COL}, NULL))"
            for label, condition in _LABEL_CONDITIONS.items()
        },
    )
    return grouped_df.selectExpr(
        "*",
        f"{count_true(f'first_{label}_id IS NOT NULL' for label in _LABEL_CONDITIONS)} AS distinct_rows",
        "first_bad_id IS NOT NULL AND first_good_id IS NOT NULL AS is_conflict",
    )


def get_non_conflicting_rows(
    grouped_df: DataFrame, features: Sequence[str], keep_unlabelled: bool = False
) -> DataFrame:
    """Explode `group_applicants` output into one application per label, excluding conflicting groups."""
    labelled_struct = "struct(coalesce(first_bad_id, first_good_id) AS id, int(first_bad_id IS NOT NULL) AS label)"
    unlabelled_struct = "struct(first_unlabelled_id AS id, int(NULL) AS label)"
    first_records_expr = (
        f"array({labelled_struct}, {unlabelled_struct})"
        if keep_unlabelled
        else f"array({labelled_struct})"
    )
    feature_cols = [quoted(name) for name in features]
    exploded_df = (
        grouped_df.filter("NOT is_conflict")
        .selectExpr(*feature_cols, f"inline({first_records_expr})")
        .filter("id IS NOT NULL")
    )
    return exploded_df.selectExpr(
        f"id AS {ID_COL}", *feature_cols, f"label AS {LABEL_COL}"
    )


def find_duplicate_applicants(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Summarise each group of two or more rows with identical features."""
    duplicates_df = group_applicants(df, features).filter("row_count > 1")
    return duplicates_df.selectExpr(
        "least(first_bad_id, first_good_id, first_unlabelled_id) AS first_application_id",
        "row_count",
        "bad_rows",
        "good_rows",
        "unlabelled_rows",
        "row_count - distinct_rows AS surplus_rows",
        "is_conflict",
    )
