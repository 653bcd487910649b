"""History and return operators on small worked examples, made up for the tests."""

from __future__ import annotations

import datetime as dt

from tidemark.operators import history, returns


def _at(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day)


def test_a_value_that_returns_opens_a_new_vintage(spark):
    d, other = _at(1), _at(2)
    rows = [("s", _at(10 + n), n, d, v) for n, v in enumerate([1.0, 1.0, 2.0, 1.0, None])]
    rows += [("s", _at(10), 0, d, 0.5), ("s", _at(14), 4, other, 7.0)]  # a date twice in a fetch; a date of one fetch
    obs = spark.createDataFrame(rows, "series string, landed_at timestamp, fetch long, date timestamp_ntz, value double")
    got = {(r.date, r.value, r.known_from.day, r.known_to and r.known_to.day) for r in history.value_vintages(obs).collect()}
    assert got == {(d, 1.0, 10, 12), (d, 2.0, 12, 13), (d, 1.0, 13, 14), (other, 7.0, 14, None)}


def test_incidents_span_runs_that_say_nothing(spark):
    status = ["pass", "fail", "skipped", None, "error", "pass", "fail"]
    rows = [(n, "test.a", s, _at(n + 1)) for n, s in enumerate(status)]
    rows += [(1, "test.a", "pass", _at(2)), (9, "test.a", "fail", None)]  # failing wins; a run without a time
    runs = spark.createDataFrame(rows, "run_id long, unique_id string, status string, completed_at timestamp")
    got = sorted(tuple(r) for r in history.build_incidents(runs).collect())
    assert got == [("test.a", 1, 4, 2, _at(2), _at(6)), ("test.a", 6, 6, 1, _at(7), None)]


def test_missing_bars_name_what_landed_data_has(spark):
    bars = "ticker string, date timestamp_ntz, close double"
    stg = spark.createDataFrame(
        [("A", _at(1), 1.0), ("A", _at(5), 1.0), (" a", _at(2), 1.0), ("B", _at(3), 1.0), ("B", _at(4), 1.0)], bars
    )
    bronze = stg.union(spark.createDataFrame([("A", _at(3), 0.0)], bars))
    fallback = spark.createDataFrame([("A", _at(4), 2.0), ("A", _at(2), None)], bars)
    tickers = spark.createDataFrame([("A",), ("A",), ("B",)], "ticker string")
    got = sorted(tuple(r) for r in history.missing_bars(stg, bronze, fallback, tickers).collect())
    day = [_at(n).date() for n in (2, 3, 4)]
    assert got == [("A", day[0], False, True, False), ("A", day[1], True, False, False), ("A", day[2], False, False, True)]


def test_trades_start_at_crossings_after_the_first_full_average(spark):
    above = [True, True, False, True, True, False, True]  # from the 30th row on
    short = [2.0] * 29 + [2.0 if a else 1.0 for a in above]
    rows = [("A", dt.datetime(2024, 1, 1) + dt.timedelta(n), n + 1.0, s, 1.0) for n, s in enumerate(short)]
    gold = spark.createDataFrame(rows, "ticker string, date timestamp_ntz, close double, sma_7 double, sma_30 double")
    got = sorted((r.entry_close, r.exit_close, r.rows_held) for r in returns.crossover_trades(gold).collect())
    assert got == [(33.0, 35.0, 2), (36.0, None, None)]


def test_a_month_without_its_predecessor_has_no_return(spark):
    gold = spark.createDataFrame(
        [("A", dt.datetime(2024, m, 5), c) for m, c in ((1, 10.0), (2, 11.0), (4, 12.0))],
        "ticker string, date timestamp_ntz, close double",
    )
    macro = spark.createDataFrame(
        [(dt.datetime(2024, 2, 1), "selic_daily", 10.0), (dt.datetime(2024, 2, 1), "ipca_monthly", -100.0)],
        "date timestamp_ntz, series string, value double",
    )
    got = {r.month.month: r for r in returns.monthly_real_returns(gold, macro).collect()}
    assert got[1].nominal_return is None and got[4].nominal_return is None
    assert abs(got[2].excess_return) < 1e-12 and got[2].real_return is None and got[2].inflation == -1
