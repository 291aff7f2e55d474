"""Shared fixtures for the Spark session and the source datasets."""

import itertools
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from parcelpace.session import SESSION_SETTINGS
from tests import sources
from tests.faults import SimulatedCrash

_JVM_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local SparkSession tuned for many small jobs.

    The session time zone observes daylight saving time, which must not affect any result.
    """
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", _JVM_JIT_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings_for_test(
    spark: SparkSession,
) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_settings: dict[str, str | None] = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def stop_at(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Patch a method to raise ``SimulatedCrash`` on a given call, as if the job had been killed."""

    def inject_crash(
        owner: type, method: str, call: int = 1, after: bool = False
    ) -> None:
        original = getattr(owner, method)
        call_counter = itertools.count(1)

        def wrapper(*args, **kwargs):
            if next(call_counter) != call:
                return original(*args, **kwargs)
            if after:
                original(*args, **kwargs)
            raise SimulatedCrash

        monkeypatch.setattr(owner, method, wrapper)

    return inject_crash


@pytest.fixture(scope="session")
def marketplace() -> str:
    """Return the path to a realistic marketplace dataset with a few thousand orders."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def worked(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a seven-order dataset whose expected results were calculated by hand."""
    return sources.write(
        tmp_path_factory.mktemp("worked"), sources.WORKED_EXAMPLE_TABLES
    )


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write random multi-file tables with many nulls, duplicates and edge-case strings."""
    tables = sources.generate_skewed_tables(seed=7)
    return sources.write_split_tables(
        tmp_path_factory.mktemp("awkward"), tables, n_files=3
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset in which every table is empty."""
    return sources.write(tmp_path_factory.mktemp("empty"), {})
