"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from starworks.session import local_session
from tests.odd_feeds import generate_edge_case_feeds, write_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session in a time zone with DST gaps at midnight, which must not affect any result."""
    root = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(root / "checkpoints"),
        "spark.sql.warehouse.dir": str(root / "catalog"),
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "3",
        # AQE would coalesce small inputs into one partition, hiding bugs at partition boundaries.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": (
            "-Xms2g -XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
    }
    session = local_session(8, settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings for one test."""
    original_settings = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_dir():
    """Realistic dataset with about 50,000 order rows."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Dataset ten times the size of ``sample_dir``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Small edge-case dataset with nulls, duplicates, ties and extreme values."""
    return write_feeds(tmp_path_factory.mktemp("odd"), generate_edge_case_feeds())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Dataset in which every feed is empty."""
    feeds = {
        name: table.slice(0, 0) for name, table in generate_edge_case_feeds().items()
    }
    return write_feeds(tmp_path_factory.mktemp("empty"), feeds)
