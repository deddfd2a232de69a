"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]
PROJECT_TABLES = ("hits", "page_html", "referral_sites", "field_list", "warehouse_pages", "load_marks", "page_scrapes",
                  "stored_facts", "campaign_pages")


def sf_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="sitepulse-test-ckpt-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("sitepulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.checkpoint.dir", checkpoint)
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each project table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if hasattr(v, "as_tuple"):  # Decimal
        return float(v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    return v


def _sort_key(row):
    return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in row))


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of_spark(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=_sort_key)


def rows_of_duck(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_sort_key)


def assert_same(df, con, sql, cols=None):
    cols = cols or df.columns
    got = rows_of_spark(df, cols)
    want = rows_of_duck(con, sql, cols)
    assert len(got) == len(want), f"rows: spark {len(got)} vs duckdb {len(want)}"
    bad = [(a, b) for a, b in zip(got, want) if not all(_close(x, y) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
