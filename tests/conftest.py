"""Shared fixtures for the Spark session and recorded test datasets."""

import os
from pathlib import Path

import pytest

from windrow.session import create_session, scoped_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session whose time zone has DST and a half-hour offset, to expose time zone bugs."""
    settings = {
        "spark.master": "local[8]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.log.level": "FATAL",
    }
    session = create_session("tests", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def recorded():
    """Return the directory containing the recorded tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins for the duration of a test."""
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
