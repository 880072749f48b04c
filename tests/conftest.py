"""Shared Spark session and data folders for the tests (TEST_DATA_DIR names the data root)."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from cardwatch.session import build_session

    session = build_session(
        "local[4]",
        app_name="cardwatch-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        folder = tempfile.mkdtemp(prefix="cardwatch-test-")
        session.sparkContext.setCheckpointDir(folder)
        session.conf.set("spark.checkpoint.dir", folder)
    yield session


@pytest.fixture(scope="session")
def small_root():
    from compare import data_dir

    return data_dir("sf0.01")
