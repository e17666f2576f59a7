"""Shared fixtures: one local Spark session, the sample data folders, DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

from martkit.session import WORK_DIR_CONF


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="martkit-test-")
    session = (SparkSession.builder.master("local[4]")
               .appName("martkit-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    # The checkpoint folder is unset in a local test session, so the tests name their own.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
    session.conf.set(WORK_DIR_CONF, f"{scratch}/work")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="martkit-scratch-")


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_rows, sql_rows, columns=None):
    """Equal as multisets of rows; floats compared to 6 decimals."""
    left = as_bag([tuple(r) for r in spark_rows])
    right = as_bag([tuple(r) for r in sql_rows])
    if left != right:
        only_l = list((left - right).elements())[:5]
        only_r = list((right - left).elements())[:5]
        raise AssertionError(f"rows differ; only in job: {only_l}; only in SQL: {only_r}; "
                             f"sizes {sum(left.values())} vs {sum(right.values())}")
