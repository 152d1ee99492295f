import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("apartment_prices", "tbilisi_feed", "yerevan_feed", "baku_feed", "listing_snapshots")


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="flatlens-test-checkpoints-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("flatlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.sparkContext.getCheckpointDir() or session.conf.get("spark.checkpoint.dir", None)):
        session.sparkContext.setCheckpointDir(checkpoints)
    yield session


@pytest.fixture()
def scratch():
    """A fresh local folder for one test's tables."""
    return tempfile.mkdtemp(prefix="flatlens-test-")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else repr(v)
    return repr(v)


def as_multiset(rows, drop=()):
    return sorted(tuple(norm(v) for i, v in enumerate(r) if i not in drop) for r in rows)


def assert_same_rows(got, want, drop=()):
    """Equal multisets of rows, with doubles equal to one part in a billion."""

    def key(row):
        return [f"{v:.6g}" if isinstance(v, float) else repr(v) for v in row]

    got, want = (sorted((tuple(v for i, v in enumerate(r) if i not in drop) for r in rows), key=key) for rows in (got, want))
    assert len(got) == len(want)
    for a, b in zip(got, want):
        for x, y in zip(a, b, strict=True):
            close = isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-9)
            assert close or norm(x) == norm(y), (a, b)
