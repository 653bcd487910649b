"""Jobs without an exact statement: sketches, publishing, refresh and report."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.plans.models import Pipeline


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_approx_quantiles_within_rank_error(spark, tables):
    approx = {r["ticker"]: r for r in jobs.approx_return_quantiles(spark, tables).collect()}
    daily = Pipeline(spark, tables).gold_market_daily
    exact = daily.where(F.col("daily_return").isNotNull()).groupBy("ticker").agg(
        F.sort_array(F.collect_list("daily_return")).alias("v")
    )
    tickers = {r["ticker"] for r in daily.select("ticker").distinct().collect()}
    assert set(approx) == tickers
    seen = 0
    for row in exact.collect():
        values, got = row["v"], approx[row["ticker"]]
        n = len(values)
        assert got["n_returns"] == n
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            ranks = [i + 1 for i, v in enumerate(values) if v == got[col]]
            assert ranks, "reported value must be one of the returns"
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
        seen += 1
    assert seen > 0
    empty = [r for r in approx.values() if r["n_returns"] == 0]
    assert all(r["p05"] is None and r["p50"] is None and r["p95"] is None for r in empty)


def test_approx_distinct_tickers_within_error(spark, tables):
    approx = {r["date"]: r["n_tickers_approx"] for r in jobs.approx_tickers_per_day(spark, tables).collect()}
    bronze = Pipeline(spark, tables).bronze_prices
    exact = {r["date"]: r["n"] for r in bronze.groupBy("date").agg(F.countDistinct("ticker").alias("n")).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[d] - exact[d]) / exact[d] for d in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_macro_wide_all_series_extends_the_core_table(spark, tables):
    wide = jobs.macro_wide_all_series(spark, tables)
    catalog = [r["series"] for r in Pipeline(spark, tables).landing.indicator_catalog.collect()]
    assert len(wide.columns) == 1 + len(catalog)
    core = {r["date"]: r for r in jobs.gold_macro_wide(spark, tables).collect()}
    got = {r["date"]: r for r in wide.collect()}
    assert set(got) == set(core)
    for d, r in got.items():
        assert r["selic_daily"] == core[d]["selic_daily"]
        assert r["ipca_monthly_last_known"] == core[d]["ipca_monthly_last_known"]


def test_bronze_refresh_rerun_writes_the_same(spark, tables):
    first = sorted(tuple(r) for r in jobs.bronze_refresh(spark, tables).collect())
    again = sorted(tuple(r) for r in jobs.bronze_refresh(spark, tables).collect())
    assert first == again and [t for t, _ in first] == ["macro_indicators", "market_prices"]
    assert dict(first)["market_prices"] == Pipeline(spark, tables).bronze_prices.count()


def test_layer_publish_creates_views_and_tables(spark, tables):
    out = {r["relation"]: r for r in jobs.layer_publish(spark, tables).collect()}
    assert {r["kind"] for r in out.values() if r["layer"] == "silver"} == {"view"}
    assert {r["kind"] for r in out.values() if r["layer"] == "gold"} == {"table"}
    assert spark.catalog.getTable("silver.stg_market_prices").tableType == "VIEW"
    p = Pipeline(spark, tables)
    assert out["stg_market_prices"]["row_count"] == p.stg_market_prices.count()
    assert out["gold_market_daily"]["row_count"] == p.gold_market_daily.count()
    assert out["gold_macro_market_correlation"]["row_count"] == 1


def test_full_refresh_stop_and_continue(spark, tables):
    stop = {r["relation"]: r for r in jobs.full_refresh(spark, tables, "stop").collect()}
    go = {r["relation"]: r for r in jobs.full_refresh(spark, tables, "continue").collect()}
    assert len(stop) == len(go) == 8
    assert all(r["status"] == "built" for r in go.values())
    # Dirty bronze fails a not-null rule, so its dependants are skipped.
    assert stop["macro_indicators"]["status"] == "built"
    assert stop["gold_macro_market_correlation"]["status"] == "skipped"
    assert stop["gold_macro_market_correlation"]["row_count"] is None
    assert go["gold_macro_market_correlation"]["row_count"] == 1


def test_report_build_writes_every_dataset(spark, tables):
    out = {r["dataset"]: r for r in jobs.report_build(spark, tables).collect()}
    assert set(out) == {"price_series", "policy_rate_series", "exchange_rate_series", "latest_returns",
                        "correlation_tiles", "basket_vs_fx"}
    assert out["correlation_tiles"]["row_count"] == 3
    assert all(r["row_count"] > 0 for r in out.values())
