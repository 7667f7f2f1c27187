"""Shared fixtures: one local Spark session and the folder of test tables.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1; it has no default.
"""

from __future__ import annotations

import math
import os

import pytest

from corvid.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[8]", shuffle_partitions=8, app="corvid-tests")
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


def normalize(value):
    """Comparable form of a result value (floats rounded, sequences as tuples)."""
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "__float__") and type(value).__name__ == "Decimal":
        return round(float(value), 6)
    return value


def sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_close(a, b, rel=1e-6) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if abs(x - y) > rel * max(1.0, abs(x), abs(y)):
                return False
        elif x != y:
            return False
    return True


def assert_same_rows(actual: list, expected: list) -> None:
    got = sorted([tuple(normalize(v) for v in r) for r in actual], key=sort_key)
    want = sorted([tuple(normalize(v) for v in r) for r in expected], key=sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not rows_close(g, w)]
    assert not bad, f"first differences: {bad[:3]}"
