import os
import time
from pathlib import Path

import pytest

from reviewtide.deployment import Deployment
from reviewtide.session import build_session
from tests.odd_rows import copy_with_edge_case_rows

# PySpark converts timestamps to datetimes in the process's local time zone.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a non-UTC Spark session, since results must not depend on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def deployment(spark, tmp_path):
    return Deployment(spark, str(tmp_path / "deployment"))


@pytest.fixture(scope="session")
def data_dir(data_root, tmp_path_factory):
    """Return a copy of the smallest sample dataset with edge-case rows added to every table."""
    return copy_with_edge_case_rows(
        data_root / "sf0.001", tmp_path_factory.mktemp("data")
    )
