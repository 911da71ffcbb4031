"""Test that transformations over all application columns stay compact and run as compiled code."""

import re

import pytest

from loanloom.fields import ID_COL
from loanloom.operators.cleaning import deduplicate_and_parse
from loanloom.sources.tables import load
from tests.support import collect_sorted_rows

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


def test_deduplication_partitions_by_single_string_key_and_label(
    spark, data_dir, capsys
):
    deduplicate_and_parse(load(spark, data_dir, "applications")).explain()
    assert re.search(
        r"hashpartitioning\(\w+#\d+, target_bad#\d+, \d+\)", capsys.readouterr().out
    )


def test_commas_and_whitespace_do_not_cause_key_collisions_or_shift_fields(spark):
    # These malformed values are synthetic test data.
    value_pairs = [
        ("1,2", "3"),
        ("1", "2,3"),
        (" 1,2", "3"),
        ("1,3", "3"),
        (" x312C32", "3"),
        ("4", None),
        ("4", " "),
    ]
    rows = [
        (row_id, *pair, 7.0) for row_id, pair in enumerate([*value_pairs, (None, "4")])
    ]
    raw_df = spark.createDataFrame(
        rows, f"{ID_COL} bigint, laufkont string, moral string, hoehe double"
    )
    actual = collect_sorted_rows(
        deduplicate_and_parse(raw_df)
        .filter("hoehe = 7")
        .select(ID_COL, "laufkont", "moral")
    )
    assert actual == [
        (0, None, 3),
        (1, 1, None),
        (3, None, 3),
        (4, None, 3),
        (5, 4, None),
        (7, None, 4),
    ]
    assert collect_sorted_rows(
        deduplicate_and_parse(raw_df.select(ID_COL, "hoehe"))
    ) == [(0, 7)]
