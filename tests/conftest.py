"""Shared fixtures: one local Spark session and DuckDB views of the tables.

The folder holding the sf0.001, sf0.01 and sf0.1 data sets comes from the
environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from shoplens.session import RECOMMENDED_CONF

TABLES = ("invoice_lines", "scored_customers", "lookup_requests", "products")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[8]").appName("shoplens-tests")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", "8").config(
        "spark.driver.memory", "8g"
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    # Tests run on one machine, so a private temporary folder is shared storage
    # enough; a cluster names its own through spark.checkpoint.dir.
    if not session.sparkContext.getCheckpointDir():
        configured = session.conf.get("spark.checkpoint.dir", None)
        session.sparkContext.setCheckpointDir(configured or tempfile.mkdtemp(prefix="run-"))
    yield session


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(sf: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables of one data set as views."""
    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(data_dir(sf), f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def normalise(rows, float_digits: int = 6) -> list[tuple]:
    """Rows as sortable tuples with floats rounded, for order-free comparison."""
    out = []
    for row in rows:
        vals = []
        for v in row:
            if isinstance(v, float):
                v = round(v, float_digits)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def assert_same_rows(spark_df, con, sql: str, float_digits: int = 6):
    got = normalise(rows_of(spark_df), float_digits)
    want = normalise(con.execute(sql).fetchall(), float_digits)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
