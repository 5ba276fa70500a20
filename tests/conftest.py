"""Fixtures for the shared Spark session, the sample data, and limits that force the large-input code paths."""

import os
from pathlib import Path

import pytest

from matchframe import settings
from matchframe.runtime import build_session

# Limits low enough that a few hundred rows are treated as too large to broadcast or to fit in one task.
TINY_LIMITS = {
    settings.BROADCAST_BYTES: 0,
    settings.TASK_ROWS: 400,
    settings.TASK_PAIRS: 4,
    settings.TILE_KEYS: 48,
    settings.BLOCK_KEYS: 12,
    settings.SCAN_KEYS: 10,
    settings.COMPARISONS_PER_ROW: 1,
    settings.TASK_EDGES: 12,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "matchframe-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tiny_limits(spark):
    for setting, value in TINY_LIMITS.items():
        spark.conf.set(setting.key, value)
    yield
    for setting in TINY_LIMITS:
        spark.conf.unset(setting.key)


@pytest.fixture(params=["default_limits", "tiny_limits"])
def any_limits(request):
    if request.param == "tiny_limits":
        request.getfixturevalue("tiny_limits")
