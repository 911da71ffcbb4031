"""Tests that cleaning and feature jobs compute each intermediate table once without changing edge-case results."""

import pytest

from loanloom.fields import FEATURES, ID_COL, LABEL_COL
from loanloom.operators.duplicates import count_duplicates
from loanloom.runtime import create_small_table
from tests.support import make_application

# Synthetic test rows with corrupt values and duplicate IDs.
EDGE_CASE_LOANS = [
    make_application(1, hoehe="1000"),
    make_application(1, hoehe="1000"),
    make_application(1, hoehe="1100", kredit="0"),
    make_application(2, hoehe="1000.0", verw=None),
    make_application(3, hoehe="1200", verw="99", laufzeit="0", kredit="2"),
    make_application(4, hoehe="1300", moral="abc", kredit=None),
    make_application(5, **dict.fromkeys([*FEATURES, "kredit"])),
]


@pytest.fixture
def plans_given_to(monkeypatch, capsys):
    """Record the optimized plan, with statistics, of each DataFrame passed to a function."""

    def spy_on(target, name):
        plans, original = [], getattr(target, name)

        def record_plan(df, *args, **kwargs):
            df.select("*").explain("cost")
            plans.append(capsys.readouterr().out.partition("\n")[2])
            return original(df, *args, **kwargs)

        monkeypatch.setattr(target, name, record_plan)
        return plans

    return spy_on


@pytest.fixture
def odd_processed(spark):
    """Return synthetic processed rows with duplicate IDs and null labels.

    Low- and high-cardinality features include null or invalid values.
    """
    return spark.range(0, 200, 1, 2).selectExpr(
        f"id % 150 AS {ID_COL}",
        "if(id % 11 = 0, NULL, double(id % 37)) AS hoehe",
        "if(id % 7 = 0, NULL, double(id % 4)) AS laufkont",
        "CASE id % 18 WHEN 0 THEN NULL WHEN 3 THEN double('nan') ELSE id % 18 / 2 - 1 END AS verw",
        "double(id % 13) AS moral",
        "double(NULL) AS telef",
        f"if(id % 17 = 0, NULL, int(id % 3 = 0)) AS {LABEL_COL}",
    )


@pytest.mark.parametrize(
    ("rows", "duplicates"),
    [
        ([], 0),
        ([(1.0, 2.0), (2.0, 1.0)], 0),
        # Spark's hash skips nulls, so these two distinct rows cause a hash collision.
        ([(1.0, None), (None, 1.0)], 0),
        ([(0.0, 1.0), (-0.0, 1.0)], 1),
        ([(1.0, None), (None, 1.0), (None, 1.0), (None, None), (None, None)], 2),
    ],
)
def test_duplicate_count_is_exact_with_likely_distinct_hint(spark, rows, duplicates):
    df = create_small_table(spark, rows, "a double, `b.c` double")
    assert count_duplicates(df, df.columns, likely_distinct=True) == duplicates
