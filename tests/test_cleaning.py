"""Tests for cleaning job outputs and handling of incomplete inputs."""

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from loanloom.fields import ID_COL, LABEL_COL
from loanloom.operators.cleaning import assert_binary_label
from loanloom.operators.columns import align_columns, strip_prefixes
from loanloom.plans.validation import validate_applications
from loanloom.runtime import create_small_table
from loanloom.sources.tables import load
from tests.support import add_rows, make_application, read_json, collect_sorted_rows

LOANS = [
    make_application(1, hoehe="1000", verw="3"),
    make_application(2, hoehe=" 1000 ", verw="3"),
    make_application(3, hoehe="1000.0", verw="99"),
    make_application(4, hoehe="1100", verw="3", kredit="0"),
    make_application(5, hoehe="1200", verw="3", kredit="0"),
    make_application(6, hoehe="1200", verw="3", kredit="1"),
    make_application(7, hoehe="1200", verw="3", kredit=None),
    make_application(8, hoehe="1300", verw="3", kredit="?"),
    make_application(9, hoehe="90000", verw="3"),
    make_application(10, hoehe=None, verw="3"),
]


def test_validation_reports_missing_columns_and_profiles_empty_table(spark, tmp_path):
    empty_table = pa.table(
        {ID_COL: pa.array([], pa.int64()), "hoehe": pa.array([], pa.string())}
    )
    profile_df = validate_applications(
        spark, add_rows(tmp_path, "applications", empty_table), str(tmp_path / "out")
    )
    assert collect_sorted_rows(profile_df) == [("hoehe", 0, 0, 0, 0, 0, 0, 0)]
    assert (
        len(read_json(tmp_path / "out" / "validation_report.json")["missing_columns"])
        == 20
    )


def test_non_binary_label_raises(spark):
    with pytest.raises(PySparkException, match="must be 0 or 1, not 2"):
        assert_binary_label(spark.range(3).toDF(LABEL_COL)).collect()


def test_strips_prefixes_and_aligns_columns(spark):
    df = strip_prefixes(
        create_small_table(
            spark, [(1, 2.0, 3.0)], "id int, `metrics.b` double, `params.extra` double"
        )
    )
    assert align_columns(df, ["verw_2.5", "b"], keep=["id"]).first().asDict() == {
        "id": 1,
        "verw_2.5": 0.0,
        "b": 2.0,
    }
