"""Feed parsing: fetch judgement, clocks, failover and landing selection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.plans.bronze import load_bronze_macro, load_bronze_prices, source_decisions
from tidemark.sources.indicator_feed import judge_indicator_fetches, parse_indicator_fetches
from tidemark.sources.price_feeds import judge_fallback_fetches, parse_fallback_fetches

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
FETCH_DDL = "code bigint, landed_at timestamp, payload string"
FB_DDL = "ticker string, landed_at timestamp, payload string"
BARS_DDL = "ticker string, Date string, Open double, High double, Low double, Close double, Volume bigint, landed_at timestamp"


def test_indicator_rejection_reasons(spark):
    # Payloads made up for the test, one per rejection reason plus a good one.
    payloads = [
        None,
        '{"data": "01/01/2020"}',
        '[{"data":"01/01/2020","valor":"1.0"',
        "[]",
        '[{"data":"31/02/2020","valor":"1.0"}]',
        '[{"data":"2/1/2020","valor":"1,5"},{"data":"02/01/2020","valor":"-0.38"}]',
    ]
    df = spark.createDataFrame([(i, T0, p) for i, p in enumerate(payloads)], FETCH_DDL)
    reasons = [r["reason"] for r in judge_indicator_fetches(df).orderBy("code").collect()]
    assert reasons == ["null", "malformed", "malformed", "empty", "bad_date", None]
    rows = parse_indicator_fetches(df).collect()
    assert [(r["date"], r["value"]) for r in rows] == [(dt.datetime(2020, 1, 2), None), (dt.datetime(2020, 1, 2), -0.38)]


def test_fallback_parse_and_reasons(spark):
    # Made-up fallback payloads covering the empty and broken shapes.
    good = ('{"results":[{"symbol":"B","historicalDataPrice":[{"date":1577970000,"open":1,"high":2,"low":0.5,'
            '"close":1.5,"volume":10}]},{"symbol":"Z","historicalDataPrice":[{"date":1577970000,"close":9}]}]}')
    payloads = [None, "{}", '{"results":[]}', '{"error":true,"message":"Too many requests"}', "{\"res", good]
    df = spark.createDataFrame([(f"T{i}", T0, p) for i, p in enumerate(payloads)], FB_DDL)
    reasons = [r["reason"] for r in judge_fallback_fetches(df).orderBy("ticker").collect()]
    assert reasons == ["null", "no_results", "no_results", "no_results", "malformed", None]
    rows = parse_fallback_fetches(df, "2019-01-01").collect()
    assert len(rows) == 1
    assert rows[0]["date"] == dt.datetime(2020, 1, 2, 13, 0) and rows[0]["volume"] == 10


def test_failover_never_mixes_sources(spark):
    bars = spark.createDataFrame(
        [("A.SA", "2020-01-02 00:00:00-03:00", 1.0, 1.0, 1.0, 1.0, 1, T0)], BARS_DDL
    )
    doc = '{"results":[{"historicalDataPrice":[{"date":1577970000,"close":2.0,"volume":5}]}]}'
    fb = spark.createDataFrame([("A.SA", T0, doc), ("B.SA", T0, doc)], FB_DDL)
    catalog = spark.createDataFrame([("C.SA", None, None)], "ticker string, company_name string, sector string")
    rows = load_bronze_prices(bars, fb, "2019-01-01").rows.orderBy("ticker").collect()
    assert [(r["ticker"], r["close"]) for r in rows] == [("A.SA", 1.0), ("B.SA", 2.0)]
    decided = {r["ticker"]: (r["source"], r["rows"]) for r in source_decisions(bars, fb, catalog, "2019-01-01").collect()}
    assert decided == {"A.SA": ("primary", 1), "B.SA": ("fallback", 1), "C.SA": ("none", 0)}


def test_newest_landing_wins_with_repeats(spark):
    later = T0 + dt.timedelta(hours=5)
    rows = [
        ("X.SA", "2020-01-02 00:00:00-03:00", 1.0, 1.0, 1.0, 1.0, 1, T0),
        ("X.SA", "2020-01-02 00:00:00-03:00", 2.0, 2.0, 2.0, 2.0, 2, later),
        ("X.SA", "2020-01-02 00:00:00-03:00", 2.0, 2.0, 2.0, 2.0, 2, later),
        ("x.sa", "2020-01-02 00:00:00-03:00", 3.0, 3.0, 3.0, float("nan"), 3, T0),
    ]
    bars = spark.createDataFrame(rows, BARS_DDL)
    empty_fb = spark.createDataFrame([], FB_DDL)
    got = load_bronze_prices(bars, empty_fb, "2019-01-01").rows.orderBy("ticker", "close").collect()
    assert [(r["ticker"], r["close"]) for r in got] == [("X.SA", 2.0), ("X.SA", 2.0), ("x.sa", None)]


def test_bronze_macro_uses_latest_fetch_only(spark):
    catalog = spark.createDataFrame([("s", 7, "daily", "u", "d")], "series string, code bigint, frequency string, unit string, description string")
    older = '[{"data":"01/01/2020","valor":"1.0"},{"data":"02/01/2020","valor":"2.0"}]'
    fetches = spark.createDataFrame(
        [(7, T0, older), (7, T0 + dt.timedelta(days=1), "[]"), (8, T0, older)], FETCH_DDL
    )
    load = load_bronze_macro(fetches, catalog, "2019-01-01")
    assert load.rows.count() == 0
    assert [(r["source_key"], r["reason"]) for r in load.rejected.collect()] == [("s", "empty")]


def test_landing_reads_declared_schema(spark, sf0001):
    from tidemark.sources.landing import Landing

    bars = Landing(spark, sf0001).primary_bars
    assert [f.name for f in bars.schema.fields][:2] == ["ticker", "Date"]
    assert bars.where(F.col("ticker").isNull()).count() == 0


def test_bronze_does_not_depend_on_session_zone(spark, sf0001):
    from tidemark.plans.models import Pipeline

    def snapshot():
        p = Pipeline(spark, sf0001)
        prices = sorted(tuple(r) for r in p.bronze_prices.collect())
        macro = sorted(tuple(r) for r in p.bronze_macro.collect())
        return prices, macro

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        east = snapshot()
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        west = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert east == west
