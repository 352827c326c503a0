"""Shared fixtures: a local Spark session, the test tables and a DuckDB oracle.

The folder holding the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` table
sets is taken from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("product_returns", "sales_lines", "return_feed", "product_catalog", "customer_accounts", "category_profile")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("returnlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="returnlens-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="returnlens-test-")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def dataset(request):
    """(folder, duckdb connection) for each table set the oracle tests run on."""
    folder = data_dir(request.param)
    return folder, duck_for(folder)


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(spark_df, con, sql: str, *, ordered: bool = True):
    """The Spark result equals the DuckDB statement's, column names and rows."""
    expected = con.execute(sql)
    names = [d[0] for d in expected.description]
    exp_rows = [tuple(_norm(v) for v in r) for r in expected.fetchall()]
    assert spark_df.columns == names
    got = rows_of(spark_df)
    if not ordered:
        got = sorted(got, key=repr)
        exp_rows = sorted(exp_rows, key=repr)
    assert len(got) == len(exp_rows)
    for g, e in zip(got, exp_rows):
        assert g == e, (g, e)
