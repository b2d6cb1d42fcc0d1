"""Shared fixtures: one local Spark session, the test-data folders, helpers."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from flowlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "flowlens-tests", master="local[4]", shuffle_partitions=8,
        extra={"spark.ui.showConsoleProgress": "false", "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="flowlens-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="flowlens-test-run-")


def normal(value):
    """A comparable form of a cell: floats rounded, NaN and null kept apart."""
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    return value


def rows_of(df, columns=None) -> list[tuple]:
    columns = columns or df.columns
    return sorted((tuple(normal(r[c]) for c in columns) for r in df.select(*columns).collect()),
                  key=repr)
