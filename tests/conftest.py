from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from emberline.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        app_name="emberline-tests",
        master="local[*]",
        shuffle_partitions=8,
        conf={"spark.ui.showConsoleProgress": "false"},
    )
    if session.sparkContext.getCheckpointDir() is None and not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="emberline-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


def duck_tables(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("detections", "gazetteer", "boundaries", "weather", "forecast_responses", "landed_objects"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


def _key(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        return (1, "NaN" if math.isnan(value) else "")
    if isinstance(value, (list, tuple)):
        return (2, str(value))
    return (3, str(value))


def _instant(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _close(a, b, tol: float) -> bool:
    a, b = _instant(a), _instant(b)
    if a == b:
        return True
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, (list, tuple)) or isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got: list[tuple], expected: list[tuple], tol: float = 1e-9) -> None:
    """Multiset equality, with a relative tolerance on floats.

    Rows are matched on their non-float values first, then compared field by field.
    """
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"

    def exact_part(row):
        return tuple(_key(v) if isinstance(v, float) else (_key(v)[0], str(_instant(v))) for v in row)

    def float_part(row):
        return tuple((v if not math.isnan(v) else -1e308) if isinstance(v, float) else 0.0 for v in row)

    g = sorted(got, key=lambda r: (exact_part(r), float_part(r)))
    e = sorted(expected, key=lambda r: (exact_part(r), float_part(r)))
    for a, b in zip(g, e):
        assert len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b)), f"{a} != {b}"
