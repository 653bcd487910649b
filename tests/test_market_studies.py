"""Jumps, rate changes, peers, growth, momentum, repaired prices and candles on examples made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pytest

from tidemark.operators import events, history, peers, returns
from tidemark.sources.landing import Landing
from tidemark.streaming import run_intraday_candles

DAY = dt.datetime(2024, 1, 1)
GOLD = "ticker string, date timestamp_ntz, close double, daily_return double"
MACRO = "series string, date timestamp_ntz, value double"


def _gold(spark, **closes):
    rows = [
        (t, DAY + dt.timedelta(n), c, None if n == 0 else c / series[n - 1] - 1)
        for t, series in closes.items()
        for n, c in enumerate(series)
    ]
    return spark.createDataFrame(rows, GOLD)


def test_a_jump_is_a_spike_a_step_or_the_latest(spark):
    calm = [100.0 * 1.01 ** (n % 2) for n in range(62)]
    gold = _gold(
        spark, spike=calm + [200.0, 100.0, 101.0], step=calm + [200.0, 202.0], latest=calm + [200.0], short=calm[:59] + [200.0, 100.0]
    )
    got = sorted((r.ticker, r.close, r.kind) for r in events.suspect_prices(gold).collect())
    assert got == [("latest", 200.0, "latest"), ("spike", 200.0, "spike"), ("step", 200.0, "step")]


def test_a_rate_change_takes_five_rows_on_either_side(spark):
    prices = [float(n + 1) for n in range(12)]
    gold = _gold(spark, A=prices, B=[1.0] * 12, C=prices[:9])
    rates = [("selic_daily", DAY + dt.timedelta(n), 1.0 if n < 6 else 2.0) for n in range(12)]
    tickers = spark.createDataFrame([("A", "x"), ("A", "x"), ("A", None)], "ticker string, sector string")
    got = events.rate_change_reaction(gold, spark.createDataFrame(rates, MACRO), tickers).collect()
    found = {r.sector: (r.change_date.day, r.tickers, r.return_before, round(r.return_after, 9), round(r.excess_after, 9)) for r in got}
    # The base is the sixth row; C ends too early, and B is in no sector.
    assert found == {"x": (7, 1, 5.0, round(5 / 6, 9), round(5 / 12, 9)), None: (7, 2, 2.5, round(5 / 12, 9), 0.0)}


def test_correlations_equal_those_of_each_pair():
    rng = np.random.default_rng(5)
    a, b = rng.normal(size=(7, 90)), rng.normal(size=(5, 90))
    a[0], a[1, :80], b[1] = 0.25, 0.5, a[2]  # constant, nearly constant, equal
    a[3, 40:], b[2, ::2] = np.nan, np.nan
    a[4, 3] = 1e5
    days, found = peers.correlations(a, b, least_days=30)
    for i in range(7):
        for j in range(5):
            both = ~np.isnan(a[i]) & ~np.isnan(b[j])
            assert days[i, j] == both.sum()
            p, q = a[i, both], b[j, both]
            if both.sum() < 30 or np.ptp(p) == 0 or np.ptp(q) == 0:
                assert found[i, j] == -np.inf
            else:
                assert found[i, j] == pytest.approx(np.corrcoef(p, q)[0, 1], abs=1e-9)


def test_peers_are_the_same_for_any_number_of_blocks(spark, warehouse, monkeypatch):
    rng = np.random.default_rng(3)
    common = rng.normal(0, 0.01, 80)
    gold = _gold(spark, **{f"T{n:02}": np.cumprod(1 + common * n / 10 + rng.normal(0, 0.01, 80)).tolist() for n in range(14)})

    def rows():
        found = peers.closest_peers(gold, warehouse.materialize, peers=4).collect()
        return sorted((r.ticker, r.position, r.peer, r.common_days, round(r.correlation, 9)) for r in found)

    whole = rows()
    monkeypatch.setattr(peers, "BLOCK", 3)
    assert len(whole) == 14 * 4 and rows() == whole


def test_returns_are_not_shuffled_to_meet_each_other(spark, warehouse, monkeypatch):
    monkeypatch.setattr(peers, "BLOCK", 2)
    prices = np.random.default_rng(4).uniform(1, 2, (9, 70)).tolist()
    found = peers.closest_peers(_gold(spark, **{f"T{n}": p for n, p in enumerate(prices)}), warehouse.materialize)
    plan = found._jdf.queryExecution().executedPlan().toString()
    # The one exchange is of the best pairs, by ticker.
    assert "CartesianProduct" in plan and plan.count("Exchange ") == 1
    assert found.count() == 9 * 8


def test_growth_starts_on_the_first_day_and_rates_count_from_the_next(spark):
    macro = [("selic_daily", DAY + dt.timedelta(n - 1), 10.0) for n in range(3)]
    macro += [("usd_brl", DAY + dt.timedelta(1), 4.0), ("usd_brl", DAY + dt.timedelta(2), 5.0), ("usd_brl", DAY - dt.timedelta(1), 9.0)]
    got = returns.growth_comparison(_gold(spark, A=[1.0, 2.0, 4.0], B=[1.0, 1.0, 1.0]), spark.createDataFrame(macro, MACRO))
    found = [tuple(v if v is None else round(v, 9) for v in r[1:]) for r in sorted(got.collect())]
    assert found == [(1.0, 1.0, 1.0, None), (1.5, 1.1, 1.0, 1.0), (2.25, 1.21, 1.0, 1.25)]


def test_momentum_needs_closes_a_year_before_and_a_month_after(spark):
    months = [dt.datetime(2023 + n // 12, n % 12 + 1, 3) for n in range(14)]
    rows = [(f"T{t:02}", m, float(t + 1) if n == 12 else 1.0, None) for t in range(20) for n, m in enumerate(months)]
    rows = [r for r in rows if r[0] != "T05" or r[1] != months[0]]
    got = sorted(returns.momentum_deciles(spark.createDataFrame(rows, GOLD)).collect())
    assert {r.month for r in got} == {dt.date(2024, 1, 1)} and [r.decile for r in got] == list(range(1, 11))
    assert sum(r.tickers for r in got) == 19 and got[0].past_return == 0.5 and got[-1].tickers == 1


def test_repair_takes_the_last_valid_landing_of_any_spelling(spark):
    bars = "date timestamp_ntz, ticker string, open double, high double, low double, close double, volume long, landed_at timestamp"
    later = [DAY + dt.timedelta(n) for n in range(4)]
    rows = [(DAY, "A", None, None, None, c, 1, at) for c, at in ((10.0, later[0]), (0.0, later[2]))]
    rows += [(later[1], " a", None, None, None, 11.0, 1, later[1]), (later[1], "A", None, None, None, 12.0, 1, later[1])]
    published = spark.createDataFrame([("A", later[1])], "ticker string, date timestamp_ntz")
    got = history.repaired_prices(spark.createDataFrame(rows * 2, bars), published).orderBy("date").collect()
    assert [(r.ticker, r.close, r.recovered) for r in got] == [("A", 10.0, True), ("A", 12.0, False)]
    assert got[0].daily_return is None and got[1].daily_return == pytest.approx(0.2)


def test_candles_do_not_depend_on_arrival(spark, warehouse):
    root = tempfile.mkdtemp(prefix="tidemark-candles-")
    at = lambda hour, minute: dt.datetime(2024, 5, 2, hour, minute, tzinfo=dt.timezone.utc)
    day = "2024-05-02 00:00:00-03:00"
    landed = [
        (at(14, 30), 12.0, 30), (at(14, 5), 10.0, None), (at(14, 30), 11.0, 20), (at(15, 0), 9.0, 40),
        (at(2, 59), 1.0, 1), (at(14, 1), float("nan"), 1), (at(14, 2), -1.0, 1), (at(14, 0) + dt.timedelta(2), 5.0, 1),
    ]
    schema = "ticker string, Date string, Open double, High double, Low double, Close double, Volume long, landed_at timestamp"
    folder = os.path.join(root, "primary_bars.parquet")
    for part in (landed[:2], landed[2:], landed[:3]):
        rows = [("A", day, 1.0, 99.0, 0.1, close, volume, when) for when, close, volume in part]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        found = run_intraday_candles(Landing(spark, root), warehouse, f"{root}/progress", max_files_per_trigger=1)
    got = sorted(tuple(r)[2:] for r in found.collect())
    assert got == [(9.0, 9.0, 9.0, 9.0, 40), (10.0, 12.0, 10.0, 12.0, 30)]
