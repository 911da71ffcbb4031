"""Reproducible splits, folds and samples.

All randomness comes from hashing the seed and the row key, so results do not depend on input order
or partitioning. Splits and folds are stratified: they compute exact thresholds on each label's
random values and then assign rows by comparison, without sorting or shuffling them.
"""

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.fields import ID_COL, LABEL_COL, SEED
from loanloom.functions.randomness import random_bits, random_index, uniform
from loanloom.functions.sql import count_true, literal, quoted
from loanloom.operators.columns import aggregate, with_expressions
from loanloom.operators.quantiles import Distribution
from loanloom.runtime import create_small_table

TEST_FRACTION = 0.25
FOLD_COUNT = 5
_ROWS_PER_BUCKET = 1_000_000
_MIN_BUCKETS = 256
_MAX_BUCKETS = 100_000


def _build_split_index_expr(
    df: DataFrame,
    random_expr: str,
    get_start_ranks: Callable[[int, int], list[list[int]]],
) -> str:
    """Build a SQL expression for a row's zero-based split index, ordering each label's rows by `random_expr`.

    `get_start_ranks` takes the good and bad row counts and returns, for each of the two labels,
    the start rank of every split after the first.
    """
    distribution = Distribution(
        df, {label: f"if({LABEL_COL} = {label}, {random_expr}, NULL)" for label in "01"}
    )
    start_ranks = {
        label: [rank for rank in ranks if rank < distribution.count(label)]
        for label, ranks in zip(
            "01", get_start_ranks(distribution.count("0"), distribution.count("1"))
        )
    }
    thresholds = distribution.at_ranks(start_ranks)
    branches = (
        f"WHEN {label} THEN {count_true(f'{random_expr} >= {literal(thresholds[label, rank])}' for rank in ranks)}"
        for label, ranks in start_ranks.items()
    )
    return f"CASE {LABEL_COL} {' '.join(branches)} END"


def assign_split(
    df: DataFrame,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    key: str = ID_COL,
) -> DataFrame:
    """Add a stratified `split_name`: 'test' for `test_share` of each label, to within one row, otherwise 'train'.

    The total size of the test set is rounded down.
    """
    if not 0 < test_share < 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}")

    def get_test_sizes(n_good: int, n_bad: int) -> list[list[int]]:
        n_good_test = int(test_share * n_good)
        return [[n_good_test], [int(test_share * (n_good + n_bad)) - n_good_test]]

    split_index_expr = _build_split_index_expr(
        df, uniform(seed, "split", quoted(key)), get_test_sizes
    )
    return with_expressions(
        df, {"split_name": f"array('test', 'train')[{split_index_expr}]"}
    )


def get_train_rows(split_df: DataFrame) -> DataFrame:
    """Return the rows assigned to the training set."""
    return split_df.filter("split_name = 'train'")


def get_test_rows(split_df: DataFrame) -> DataFrame:
    """Return the rows assigned to the test set."""
    return split_df.filter("split_name = 'test'")


def assign_folds(
    df: DataFrame, fold_count: int = FOLD_COUNT, seed: int = SEED, key: str = ID_COL
) -> DataFrame:
    """Add a stratified, 1-based `fold_no`. Within each label, fold sizes differ by at most one row."""
    if fold_count < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {fold_count}")

    def get_fold_start_ranks(*label_counts: int) -> list[list[int]]:
        return [
            [-(-count * fold // fold_count) for fold in range(1, fold_count)]
            for count in label_counts
        ]

    fold_index_expr = _build_split_index_expr(
        df, uniform(seed, "fold", quoted(key)), get_fold_start_ranks
    )
    return with_expressions(df, {"fold_no": f"1 + {fold_index_expr}"})


def resample(
    df: DataFrame, draw_count: int | None = None, seed: int = SEED, key: str = ID_COL
) -> DataFrame:
    """Sample rows uniformly with replacement, up to the input row count, and number them in `draw_no`.

    The unique key is hashed into evenly sized buckets. Rows are numbered within each bucket and
    offset by the total size of the preceding buckets. Each draw then selects one row number.
    """
    spark, row_count = df.sparkSession, df.count()
    bucket_count = min(_MIN_BUCKETS + row_count // _ROWS_PER_BUCKET, _MAX_BUCKETS)
    bucketed_df = df.selectExpr(
        "*", f"{random_index(seed, 'bucket', quoted(key), bucket_count)} AS _bucket"
    )
    bucket_sizes = dict(
        sorted(aggregate(bucketed_df, ["_bucket"], size="count(*)").collect())
    )
    offsets = accumulate(bucket_sizes.values(), initial=0)
    offsets_df = create_small_table(
        spark, zip(bucket_sizes, offsets), "_bucket bigint, _start bigint"
    )
    numbered_df = bucketed_df.join(F.broadcast(offsets_df), "_bucket").selectExpr(
        f"_start + row_number() OVER (PARTITION BY _bucket ORDER BY {quoted(key)}) AS _row_no",
        *map(quoted, df.columns),
    )
    draws_df = spark.range(
        1, 1 + (row_count if draw_count is None else min(draw_count, row_count))
    ).selectExpr(
        "id AS draw_no",
        f"1 + {random_index(seed, 'resample', 'id', max(row_count, 1))} AS _row_no",
    )
    return draws_df.join(numbered_df, "_row_no").drop("_row_no")


def sample_distinct_keys(
    df: DataFrame, sample_size: int, seed: int = SEED, key: str = ID_COL
) -> DataFrame:
    """Sample `sample_size` distinct keys, or all if there are fewer, and return one row per key with a `draw_no`.

    Only keys are shuffled to select the sample. The sampled keys, at most `sample_size`, are then
    broadcast to fetch their rows.
    """
    keys_df = (
        df.select(key)
        .distinct()
        .selectExpr(f"{random_bits(seed, 'draw', quoted(key))} AS lot", key)
    )
    sampled_keys_df = keys_df.orderBy("lot", key).limit(sample_size)
    key_array_df = aggregate(
        sampled_keys_df, [], drawn=f"sort_array(collect_list(struct(lot, {key})))"
    )
    numbered_keys_df = key_array_df.selectExpr(
        f"posexplode(drawn.{key}) AS (position, {key})"
    )
    sample_df = df.join(F.broadcast(numbered_keys_df), key).dropDuplicates([key])
    return sample_df.selectExpr("position + 1 AS draw_no", *map(quoted, df.columns))


def with_synthetic_label(
    df: DataFrame, bad_rate: float = 0.3, seed: int = SEED, key: str = ID_COL
) -> DataFrame:
    """Add random labels to an unlabelled table for a dry run. Existing labels are left unchanged."""
    if LABEL_COL in df.columns:
        return df
    return with_expressions(
        df,
        {
            LABEL_COL: f"int({uniform(seed, 'label', quoted(key))} < {literal(bad_rate)})"
        },
    )
