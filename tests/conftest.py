"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from casegrain.session import build_session

    session = build_session("local[4]", shuffle_partitions=4, extra={
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="casegrain-test-checkpoints-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


def rows(df, order=None):
    """Collected rows as plain tuples (lists for arrays), sorted for comparison."""
    out = [tuple(_plain(v) for v in r) for r in df.collect()]
    return sorted(out, key=repr) if order is None else out


def _plain(v):
    if isinstance(v, list):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(sorted(v.asDict().items()))
    return v
