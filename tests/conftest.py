"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from itertools import count
from pathlib import Path

import pytest

from matchlake.session import get_session
from matchlake.sources.data_folder import DataFolder
from matchlake.storage.store import Store
from tests.odd_rows import EDGE_CASE_TABLES
from tests.support import write_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession with a non-UTC time zone to expose any dependence on the session time zone."""
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(spark, tmp_path_factory):
    """Return data folders by name: two generated scale factors, handwritten edge cases, and empty tables."""
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(data_dir / "sf0.001"),
        "medium": str(data_dir / "sf0.01"),
        "odd": write_folder(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES),
        "empty": write_folder(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def make_data(spark, tmp_path):
    """Return a factory that creates a new data folder from the given rows for each table."""
    counter = count()
    return lambda **tables: DataFolder(
        spark, write_folder(tmp_path / f"data-{next(counter)}", **tables)
    )


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
