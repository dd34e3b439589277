"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_data import write_edge_case_dataset
from tickloom.operators.slicing import SLICES_SETTING
from tickloom.session import SESSION_SETTINGS
from tickloom.sources.warehouse import Warehouse

# Force slicing: test inputs are too small to trigger it automatically, and it is a likely source of bugs.
DEFAULT_SLICES = 6

# Disable the JVM's optimising compiler: its overhead outweighs the benefit for thousands of tiny jobs.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a local SparkSession with a non-UTC time zone to expose any dependence on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set(SLICES_SETTING, DEFAULT_SLICES)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dataset() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dataset() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dataset(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dataset(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def set_slices(spark: SparkSession) -> Iterator[Callable[[int | None], None]]:
    """Override the slice count for one test. Pass None to let the library choose it."""
    yield lambda count: (
        spark.conf.set(SLICES_SETTING, count)
        if count
        else spark.conf.unset(SLICES_SETTING)
    )
    spark.conf.set(SLICES_SETTING, DEFAULT_SLICES)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override default Spark settings for one test and unset them on teardown."""
    overridden_keys = []

    def apply_overrides(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            spark.conf.set(key, value)
            overridden_keys.append(key)

    yield apply_overrides
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def many_slices(set_slices: Callable[[int | None], None]) -> None:
    """Use a high slice count so that each slice holds only a few rows."""
    set_slices(1000)
