import os
from pathlib import Path

import pytest

from bookwright.operators.sizing import TASK_ROWS_SETTING
from bookwright.session import start_session
from tests.messy_books import write_messy_books

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            # Use a non-UTC zone to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large_scale(spark):
    """A session that forces large-data code paths by disabling auto-broadcast and lowering the rows per task."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(TASK_ROWS_SETTING, "5")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_messy_books(tmp_path_factory.mktemp("messy"), seed=1)
