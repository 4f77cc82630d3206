import os
from pathlib import Path

import pytest

from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import create_session
from tallyhouse.settings import DEFAULT_RUN
from tallyhouse.sources.feeds import Feeds
from tests.feeds import write_clean_feeds, write_feeds, write_fuzzed_feeds

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving, which must not affect any result."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.files.minPartitionNum": "2",
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_overrides(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_feeds():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample_feeds():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def hostile_feeds(tmp_path_factory):
    return write_fuzzed_feeds(tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session")
def empty_feeds(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def source(tmp_path):
    """Create empty per-test feeds that the test can append rows to."""
    return write_feeds(tmp_path / "feeds")


@pytest.fixture
def clean_source(source):
    """Populate the per-test feeds with a few rows that pass all data quality checks."""
    return write_clean_feeds(source)


@pytest.fixture
def next_run(spark, source, tmp_path):
    """Return a factory that reopens the warehouse like a new process, with all data so far."""
    return lambda run=DEFAULT_RUN: Warehouse(
        Feeds(spark, source), str(tmp_path / "tables"), run
    )
