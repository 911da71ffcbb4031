"""Shared fixtures for the Spark session and sample data."""

import pytest

from loanloom.plans.inputs import load_training_rows
from loanloom.runtime import SMALL_TABLE_SETTING
from loanloom.session import TUNING_SETTINGS, configure, start_session
from tests.support import get_sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Stop executors from importing the package from the working directory, to match cluster behavior.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        # Use a time zone with daylight saving time to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = start_session("tests", "local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def as_if_large(spark):
    """Make the operators treat every table as too large for a plain window or a broadcast."""
    spark.conf.set(SMALL_TABLE_SETTING, "0")
    yield
    spark.conf.unset(SMALL_TABLE_SETTING)


@pytest.fixture
def untuned(spark):
    """Yield the session without the library's tuning settings, to simulate a caller-provided session."""
    for key in TUNING_SETTINGS:
        spark.conf.unset(key)
    yield spark
    configure(spark, TUNING_SETTINGS)


@pytest.fixture(scope="session")
def data_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def training_table(spark, data_dir):
    return load_training_rows(spark, data_dir)


@pytest.fixture(scope="session")
def training_frame(training_table):
    return training_table.toArrow().to_pandas().set_index("application_id").sort_index()
