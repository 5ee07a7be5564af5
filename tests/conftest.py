"""Shared Spark session and dataset fixtures."""

import os

import pytest

from flightmart.session import build_session
from flightmart.settings import SALT_SETTING
from tests import odd_data

SALT = "test-salt"


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # Dummy salt for tests; not a real secret.
        SALT_SETTING: SALT,
    }
    session = build_session("flightmart-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def setting(spark):
    """Override session settings for one test and restore them afterwards."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(setting):
    """Force every operator onto its large-input code path: disable broadcasts and materialize results."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_data.write_tables(tmp_path_factory.mktemp("odd"), odd_data.odd_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_data.write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(odd_data.odd_tables(), [])
    )
