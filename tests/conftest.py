"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest

from tests import tables
from tests.settings import salted_joins, spark_setting
from wedgework import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The following settings reduce setup overhead, which dominates the runtime of hundreds of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with a half-hour offset exposes any hour or date that is not computed in UTC.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return tables.write_tables(tmp_path_factory.mktemp("odd"), tables.EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return tables.write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(tables.EDGE_CASE_TABLES, [])
    )


@pytest.fixture
def shuffled_joins(spark):
    with salted_joins(spark):
        yield


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles keep their partition count."""
    with spark_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield
