"""Every job with a DuckDB statement returns the same rows as DuckDB does."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from tidemark import jobs
from tidemark.duckdb_sql import BY_JOB

LANDED = ["indicator_catalog", "indicator_payloads", "primary_bars", "fallback_payloads", "ticker_catalog", "run_results"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_sort_key)


def _same(a, b):
    """Equal, or numbers so large that their last digits lie beyond what a double holds."""
    return a == b or isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-12)


@pytest.fixture(scope="module")
def utc_spark(spark):
    # Zone-aware landing times compare as UTC on both sides.
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_matches_duckdb(utc_spark, folder, name):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables}/{t}.parquet'")
    expected = _rows(con.execute(BY_JOB[name]).fetchall())
    got = _rows(getattr(jobs, name)(utc_spark, tables).collect())
    assert len(got) == len(expected)
    assert [(g, e) for g, e in zip(got, expected) if not all(map(_same, g, e))] == []
