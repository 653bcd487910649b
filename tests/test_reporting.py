"""Run summaries, run health and the detail checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators import quality, reporting

RUN_DDL = "run_id bigint, unique_id string, status string, execution_time double, completed_at timestamp, failures bigint, message string"
T = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def test_run_summary_and_health(spark):
    # Node results made up for the test: three tests, one model, one seed.
    results = [
        (1, "test.a", "pass", 1.0, T, 0, None),
        (1, "test.b", "fail", 1.0, T, 3, "3 rows"),
        (1, "test.c", "skipped", 1.0, T, None, None),
        (1, "test.c", "skipped", 1.0, T, None, None),
        (1, "model.m", "success", 1.0, T, None, None),
        (1, "seed.s", "success", 1.0, T, None, None),
        (0, "test.a", "pass", 1.0, T - dt.timedelta(days=1), 0, None),
    ]
    df = spark.createDataFrame(results, RUN_DDL)
    summary = {r["run_id"]: r.asDict() for r in reporting.run_summary(df).collect()}
    assert summary[1] == {"run_id": 1, "tests_passed": 1, "tests_total": 3, "models_succeeded": 1, "models_total": 1}
    gold = spark.range(5)
    health = reporting.run_health(df, gold, spark.range(2), F.lit(T)).collect()[0]
    assert health["run_id"] == 1 and health["all_passed"] is False
    assert health["message"] == "1/3 tests passing" and health["last_run_utc"] == "2025-01-01T00:00:00Z"
    assert (health["gold_market_daily_rows"], health["gold_macro_wide_rows"]) == (5, 2)


def test_run_without_tests_is_unknown(spark):
    df = spark.createDataFrame([(3, "model.m", "success", 1.0, T, None, None)], RUN_DDL)
    health = reporting.run_health(df, spark.range(0), spark.range(0), F.lit(T)).collect()[0]
    assert health["message"] == "unknown" and health["all_passed"] is False


def test_detail_checks_find_violations(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("a", -1.0), ("b", None), (None, 0.0), (None, 2.0)], "k string, v double"
    )
    assert {r["column_name"]: r["failures"] for r in quality.null_counts(df, ["k", "v"]).collect()} == {"k": 2, "v": 1}
    assert [tuple(r) for r in quality.duplicate_keys(df, ["k"]).orderBy("k").collect()] == [(None, 2), ("a", 2)]
    assert [tuple(r) for r in quality.repeated_values(df, "k").collect()] == [("a", 2)]
    assert [tuple(r) for r in quality.values_outside(df, "k", ["a"]).collect()] == [("b", 1)]
    assert tuple(quality.bounds_summary(df, "v").collect()[0]) == (2, 4)


def test_tiles_and_ranking(spark):
    corr = spark.createDataFrame([(-0.924473, None, 1234)], "corr_basket_selic double, corr_basket_usd_brl double, n_observations bigint")
    tiles = [tuple(r) for r in reporting.correlation_tiles(corr).collect()]
    assert tiles == [(1, "corr_basket_selic", "-0.92"), (2, "corr_basket_usd_brl", None), (3, "n_observations", "1,234")]
    d = dt.datetime(2024, 6, 5)
    daily = spark.createDataFrame(
        [(d, "B", None, 0.0), (d, "A", None, 0.0), (d, "C", None, None), (d, "D", None, -0.1)],
        "date timestamp_ntz, ticker string, company_name string, daily_return double",
    )
    ranked = [(r["ticker"], r["direction"]) for r in reporting.latest_returns_ranked(daily).collect()]
    assert ranked == [("A", "gain"), ("B", "gain"), ("D", "loss"), ("C", "loss")]
