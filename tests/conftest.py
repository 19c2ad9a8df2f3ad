"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from quayline.operators.joins import BROADCAST_LIMIT_SETTING
from quayline.plans.inputs import load_typed_lines
from quayline.session import CHECKPOINT_DIR_SETTING, build_session
from quayline.sources.warehouse import Warehouse
from tests import awkward
from tests.helpers import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            CHECKPOINT_DIR_SETTING: str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing one sample of the raw tables per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def awkward_lines(spark, awkward_dir):
    return load_typed_lines(spark, awkward_dir).checkpoint()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins so that every join runs as if both sides were large."""
    thresholds = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, thresholds):
        yield
