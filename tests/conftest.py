"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from fleetlens.session import CHECKPOINT_SETTING, build_session
from tests.support.plans import PhysicalPlans
from tests.support.roughen import write_fuzzed_copy
from tests.support.tables import FakeSource


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_temp_dir = tmp_path_factory.getbasetemp()
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # The sample data spans a DST transition in this time zone, which must not affect results.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.hadoop.fs.viewfs.mounttable.tests.link./tmp": base_temp_dir.as_uri(),
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the path to the sample exports for a fleet of twenty servers."""
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def rough_data(sample_data, tmp_path_factory) -> Path:
    """Fuzz the sample exports with extra nulls, zeros, ties, duplicates and dangling references."""
    folder = tmp_path_factory.mktemp("rough")
    write_fuzzed_copy(sample_data, folder)
    return folder


@pytest.fixture(params=["sample_data", "rough_data"])
def data(request) -> Path:
    return request.getfixturevalue(request.param)


@pytest.fixture
def source(spark) -> FakeSource:
    """Return an empty fake source for the test to populate."""
    return FakeSource(spark)


@pytest.fixture
def mounted(tmp_path) -> str:
    """Return ``tmp_path`` as a ViewFS URI that only the session's Hadoop config can resolve."""
    return f"viewfs://tests/tmp/{tmp_path.name}"


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def plans(spark, monkeypatch) -> PhysicalPlans:
    """Capture the physical plan of every DataFrame checkpointed or written during the test."""
    return PhysicalPlans(spark, monkeypatch)
