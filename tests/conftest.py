"""Shared fixtures for the Spark session and input data directories."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from repeatlens.session import build_session
from tests import shops


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Use a time zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_shop(tmp_path_factory) -> str:
    return shops.write_tables(tmp_path_factory.mktemp("small-shop"), shops.small_shop())


@pytest.fixture(scope="session")
def messy_shop(tmp_path_factory) -> str:
    return shops.write_tables(tmp_path_factory.mktemp("messy-shop"), shops.messy_shop())


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return shops.write_tables(
        tmp_path_factory.mktemp("empty-shop"),
        {"model_nodes": shops.messy_shop()["model_nodes"]},
    )


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_values = {}

    def set_conf(name: str, value: str) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(configure) -> None:
    """Disable AQE partition coalescing and automatic broadcast joins for the small test tables."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
