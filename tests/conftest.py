import datetime as dt
import math
import os
import tempfile

import pytest

from stratum.session import build_session


def data_dir(name: str) -> str:
    """Folder of input tables: TEST_DATA_DIR holds sf0.001, sf0.01, sf0.1 and odd."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8)
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stratum-test-"))
    yield session


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.10g}")
    if isinstance(v, dt.timedelta):
        return ("interval", v // dt.timedelta(microseconds=1))
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_cell(v) for v in r) for r in rows), key=repr)


def assert_same_rows(actual_df, expected_cursor):
    """Compare a Spark DataFrame with a DuckDB result as multisets of rows."""
    columns = [d[0] for d in expected_cursor.description]
    assert actual_df.columns == columns
    a, e = normalized(actual_df.collect()), normalized(expected_cursor.fetchall())
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"{x} != {y}"


def duckdb_views(folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con
