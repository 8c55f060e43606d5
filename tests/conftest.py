"""Shared fixtures: one local Spark session, the test-data folder, DuckDB over the same tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]

TABLES = [
    "cust_stage",
    "cust_dim",
    "order_lines",
    "rx_sales_raw",
    "product_master",
    "atc_class_map",
    "upload_files",
    "load_runs",
    "target_counts",
]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("martguard-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="martguard-tests-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def data_folder(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of(df, columns=None) -> list[tuple]:
    cols = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def assert_same_bag(df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """The DataFrame holds exactly the rows the SQL returns, compared on the SQL's columns."""
    rel = con.sql(sql)
    cols = rel.columns
    missing = [c for c in cols if c not in df.columns]
    assert not missing, f"missing columns {missing}"
    expected = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=repr)
    got = rows_of(df, cols)
    if got != expected:
        only_got = [r for r in got if r not in expected][:5]
        only_exp = [r for r in expected if r not in got][:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)}; only ours {only_got}; only SQL {only_exp}")
