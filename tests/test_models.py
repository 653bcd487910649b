"""Silver and gold models on a small hand-built example with dirty rows."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from tidemark.operators.quality import evaluate_rules
from tidemark.operators.reporting import latest_date_snapshot
from tidemark.plans import models
from tidemark.plans.rules import RULES

D = dt.datetime
PRICE_DDL = "date timestamp_ntz, ticker string, open double, high double, low double, close double, volume bigint"
MACRO_DDL = "date timestamp_ntz, series string, value double"

CLOSES = {
    "AAA.SA": [(D(2024, 5, 28), 100.0), (D(2024, 5, 29), 110.0), (D(2024, 5, 29), 110.0), (D(2024, 5, 31), 99.0),
               (D(2024, 6, 3), None), (D(2024, 6, 3), 99.0), (D(2024, 6, 4), 118.8), (D(2024, 6, 5), 0.0)],
    "BBB.SA": [(D(2024, 5, 29), 50.0), (D(2024, 5, 31), 60.0), (D(2024, 6, 3), -1.0), (D(2024, 6, 4), 54.0),
               (D(2024, 6, 5), 40.5)],
}
MACRO = [
    (D(2024, 5, 28), "selic_daily", 0.04), (D(2024, 5, 29), "selic_daily", 0.04), (D(2024, 5, 31), "selic_daily", 0.05),
    (D(2024, 6, 3), "selic_daily", 0.05), (D(2024, 6, 4), "selic_daily", None), (D(2024, 6, 5), "selic_daily", 0.06),
    (D(2024, 5, 28), "usd_brl", 5.0), (D(2024, 5, 29), "usd_brl", 5.1), (D(2024, 5, 29), "usd_brl", 5.1),
    (D(2024, 5, 31), "usd_brl", 5.1), (D(2024, 6, 3), "usd_brl", 5.0), (D(2024, 6, 4), "usd_brl", 5.05),
    (D(2024, 6, 5), "usd_brl", 5.252), (D(2024, 6, 1), "ipca_monthly", 0.21),
]


@pytest.fixture(scope="module")
def example(spark):
    bars = [(d, t, c, c, c, c, 100) for t, rows in CLOSES.items() for d, c in rows]
    prices = spark.createDataFrame(bars, PRICE_DDL)
    macro = spark.createDataFrame(MACRO, MACRO_DDL)
    meta = spark.createDataFrame([("AAA.SA", "Alpha", "Energy")], "ticker string, company_name string, sector string")
    stg_p = models.stg_market_prices(prices)
    stg_m = models.stg_macro_indicators(macro)
    daily = models.gold_market_daily(stg_p, meta)
    wide = models.gold_macro_wide(stg_m)
    return {"prices": prices, "macro": macro, "stg_p": stg_p, "stg_m": stg_m, "daily": daily, "wide": wide}


def by_key(df, *key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_gold_market_daily_values(example):
    rows = by_key(example["daily"], "ticker", "date")
    assert len(rows) == 9
    aaa = [rows[("AAA.SA", d)] for d in (D(2024, 5, 28), D(2024, 5, 29), D(2024, 5, 31), D(2024, 6, 3), D(2024, 6, 4))]
    assert [r["daily_return"] for r in aaa][0] is None
    assert [round(r["daily_return"], 6) for r in aaa[1:]] == [0.1, -0.1, 0.0, 0.2]
    assert [round(r["sma_7"], 6) for r in aaa] == [100, 105, 103, 102, 105.36]
    bbb = [rows[("BBB.SA", d)] for d in (D(2024, 5, 29), D(2024, 5, 31), D(2024, 6, 4), D(2024, 6, 5))]
    assert [round(r["sma_30"], 6) for r in bbb] == [50, 55, 54.666667, 51.125]
    assert all(r["sma_7"] == r["sma_30"] for r in rows.values())
    assert bbb[0]["company_name"] is None and aaa[0]["company_name"] == "Alpha"


def test_gold_macro_wide_fills_inflation_only(example):
    rows = by_key(example["wide"], "date")
    assert len(rows) == 7
    assert rows[(D(2024, 5, 31),)]["ipca_monthly_last_known"] is None
    assert rows[(D(2024, 6, 1),)]["usd_brl"] is None
    assert all(rows[(d,)]["ipca_monthly_last_known"] == 0.21
               for d in (D(2024, 6, 1), D(2024, 6, 3), D(2024, 6, 4), D(2024, 6, 5)))


def test_flagship_correlation(example):
    row = models.gold_macro_market_correlation(example["daily"], example["wide"]).collect()
    assert len(row) == 1
    assert round(row[0]["corr_basket_selic"], 6) == -0.924473
    assert round(row[0]["corr_basket_usd_brl"], 6) == -0.807773
    assert row[0]["n_observations"] == 4


def test_latest_snapshot_uses_table_wide_latest(example):
    snap = latest_date_snapshot(example["daily"]).collect()
    assert [r["ticker"] for r in snap] == ["BBB.SA"]


def test_quality_suite_flags_bronze_nulls(example, spark):
    relations = {
        "macro_indicators": example["macro"],
        "market_prices": example["prices"],
        "stg_macro_indicators": example["stg_m"],
        "stg_market_prices": example["stg_p"],
        "gold_macro_wide": example["wide"],
        "gold_market_daily": example["daily"],
    }
    res = evaluate_rules(relations, RULES).collect()
    assert len(res) == 21
    failed = sorted(r["rule_id"] for r in res if r["status"] == "fail")
    assert failed == ["not_null:macro_indicators:value", "not_null:market_prices:close"]
    assert [r["rule_id"] for r in res] == [r.rule_id for r in RULES]


def test_frame_edges_have_no_warm_up(spark):
    bars = [(D(2020, 1, 1) + dt.timedelta(days=n), "T", float(n), float(n), float(n), float(n), 1) for n in range(1, 36)]
    daily = models.gold_market_daily(
        models.stg_market_prices(spark.createDataFrame(bars, PRICE_DDL)),
        spark.createDataFrame([], "ticker string, company_name string, sector string"),
    )
    rows = sorted(daily.collect(), key=lambda r: r["date"])
    for n, r in enumerate(rows, start=1):
        assert r["sma_7"] == pytest.approx(n - 3 if n >= 7 else (n + 1) / 2)
        assert r["sma_30"] == pytest.approx(n - 14.5 if n >= 30 else (n + 1) / 2)
    assert rows[34]["sma_30"] == pytest.approx(20.5) and rows[9]["sma_30"] == pytest.approx(5.5)


def test_conflicting_duplicates_keep_one_whole_bar(spark):
    for order in ([12.0, 11.0], [11.0, 12.0]):
        bars = [(D(2020, 1, 2), "T", c, c + 1, c - 1, c, int(c)) for c in order]
        out = models.stg_market_prices(spark.createDataFrame(bars, PRICE_DDL)).collect()
        assert len(out) == 1 and out[0]["close"] == 11.0 and out[0]["high"] == 12.0 and out[0]["volume"] == 11


def test_zero_fx_gives_null_changes(spark):
    wide = spark.createDataFrame(
        [(D(2020, 1, d), None, v, None) for d, v in ((1, 5.0), (2, 0.0), (3, 4.0))],
        "date timestamp_ntz, selic_daily double, usd_brl double, ipca_monthly_last_known double",
    )
    got = [r["usd_brl_change"] for r in models.fx_change(wide).orderBy("date").collect()]
    assert got == [None, -1.0, None]


def test_fill_is_idempotent_and_labels_groups(spark):
    from tidemark.operators.timeseries import forward_fill, running_count

    vals = [None, 0.5, None, -0.2, None]
    df = spark.createDataFrame([(D(2020, 1, i + 1), v) for i, v in enumerate(vals)], "date timestamp_ntz, v double")
    out = df.select("date", forward_fill("v").alias("f"), running_count("v").alias("g")).orderBy("date").collect()
    assert [r["f"] for r in out] == [None, 0.5, 0.5, -0.2, -0.2]
    assert [r["g"] for r in out] == [0, 1, 1, 2, 2]
    again = df.select("date", forward_fill("v").alias("v")).select("date", forward_fill("v").alias("f"))
    assert [r["f"] for r in again.orderBy("date").collect()] == [None, 0.5, 0.5, -0.2, -0.2]


def test_results_do_not_depend_on_partitioning(example):
    a = example["daily"].collect()
    b = models.gold_market_daily(
        models.stg_market_prices(example["prices"].repartition(7)),
        example["prices"].sparkSession.createDataFrame([("AAA.SA", "Alpha", "Energy")],
                                                       "ticker string, company_name string, sector string"),
    ).collect()
    key = lambda r: (r["ticker"], r["date"])
    assert sorted(a, key=key) == sorted(b, key=key)


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_plans_are_jvm_only_and_broadcast_the_dimension(example):
    plan = plan_text(example["daily"])
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_gold_market_costs_one_shuffle_over_bronze(example, tmp_path):
    spark = example["prices"].sparkSession
    path = str(tmp_path / "bronze_prices")
    example["prices"].write.parquet(path)
    bronze = spark.read.parquet(path)
    meta = spark.createDataFrame([("AAA.SA", "Alpha", "Energy")], "ticker string, company_name string, sector string")
    daily = models.gold_market_daily(models.stg_market_prices(bronze, cluster_by_ticker=True), meta)
    plan = plan_text(daily)
    physical = plan[plan.index("== Physical Plan =="):]
    # The broadcast branch (the small dimension, reduced to one row per
    # ticker) is printed after the fact side; count the fact side's shuffles.
    fact_side = physical[: physical.index("BroadcastExchange")]
    shuffles = [line for line in fact_side.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 1 and "ticker" in shuffles[0]
    assert "BroadcastHashJoin" in physical
