"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import nullcontext
from pathlib import Path

import hypothesis
import pytest

from gridlens.session import build_session
from tests.awkward import make_edge_case_tables
from tests.support import shrunken_limits, write_tables

# Short queries on tiny tables finish before the optimising JIT compiler pays off.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"

hypothesis.settings.register_profile(
    "repeatable", deadline=None, derandomize=True, database=None
)
hypothesis.settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session in a non-UTC time zone to expose time-zone-dependent results."""
    session = build_session(
        local_cores=8,
        overrides={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data for each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Return the directory of a sample dataset large enough to train the models."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small tables with ties, duplicates and invalid values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(spark):
    """Lower the size thresholds so that small tables exercise the large-table code paths."""
    with shrunken_limits(spark):
        yield


@pytest.fixture(params=["small", "as_if_huge"])
def either_size(request, spark):
    """Run a test on both the small-table and large-table code paths."""
    with shrunken_limits(spark) if request.param == "as_if_huge" else nullcontext():
        yield
