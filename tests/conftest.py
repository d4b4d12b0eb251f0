"""Shared fixtures: one local Spark session per test run and the table folders."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from keelson.session import build_session

DATA = Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="keelson-tests-")
    session = build_session(
        "local[4]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.ui.showConsoleProgress": "false",
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parents[1]),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(DATA / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(DATA / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(DATA.parent / "odd") if not (DATA / "odd").exists() else str(DATA / "odd")
