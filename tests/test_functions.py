"""Column expressions: dates, numbers, ticker text and the safe correlation."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from tidemark.functions import (
    day_first_date,
    epoch_seconds_to_utc_clock,
    lenient_number,
    listed_symbol,
    has_listed_suffix,
    pearson,
    two_decimals,
    thousands,
    utc_clock_from_offset_text,
    wall_clock_from_offset_text,
    seconds_since_epoch,
)


def one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_day_first_dates_are_strict(spark):
    got = one_col(spark, ["02/01/2020", "2/1/2020", "31/02/2020", "1/13/2020", "2020-01-02", None, "01/01/20201"],
                  "s string", day_first_date)
    jan2 = dt.datetime(2020, 1, 2)
    assert got == [jan2, jan2, None, None, None, None, None]


def test_wall_clock_ignores_offset_and_session_zone(spark):
    got = one_col(spark, ["2020-01-02 00:00:00-03:00", "2017-11-30 00:00:00-02:00", "garbage"], "s string",
                  wall_clock_from_offset_text)
    assert got == [dt.datetime(2020, 1, 2), dt.datetime(2017, 11, 30), None]


def test_utc_clock_and_epoch(spark):
    utc = one_col(spark, ["2020-01-02 00:00:00-03:00"], "s string", utc_clock_from_offset_text)
    assert utc == [dt.datetime(2020, 1, 2, 3, 0)]
    secs = one_col(spark, ["2020-01-02 00:00:00-03:00"], "s string",
                   lambda c: seconds_since_epoch(utc_clock_from_offset_text(c)))
    assert secs == [1577934000]


def test_epoch_seconds_to_clock_is_not_truncated(spark):
    got = one_col(spark, [1577970000.0], "d double", epoch_seconds_to_utc_clock)
    assert got == [dt.datetime(2020, 1, 2, 13, 0)]


def test_lenient_number(spark):
    got = one_col(spark, ["0.5", "-0.38", "", "1,5", "NaN", "1d", "-", None, "12"], "s string", lenient_number)
    assert got == [0.5, -0.38, None, None, None, None, None, None, 12.0]


def test_two_decimals_round_half_even_on_binary_value(spark):
    got = one_col(spark, [0.125, 2.675, 1234.5, -0.924473, None], "d double", two_decimals)
    assert got == ["0.12", "2.67", "1,234.50", "-0.92", None]
    assert one_col(spark, [1234], "n bigint", thousands) == ["1,234"]


def test_listed_symbol(spark):
    tickers = ["ABC4.SA", "abc4.sa", "ABC4.SA ", "X.SA.SA", "PLAIN"]
    assert one_col(spark, tickers, "t string", listed_symbol) == ["ABC4", "abc4.sa", "ABC4.SA ", "X.SA", "PLAIN"]
    assert one_col(spark, tickers, "t string", has_listed_suffix) == [True, False, False, True, False]


def test_pearson_degenerate_inputs(spark):
    const = spark.createDataFrame([(1.0, 0.1), (2.0, 0.1), (3.0, 0.1)], "x double, y double")
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    empty = spark.createDataFrame([], "x double, y double")
    for df in (const, one, empty):
        assert df.agg(pearson(F.col("y"), F.col("x"))).first()[0] is None


def test_pearson_constant_across_partitions(spark):
    df = spark.range(0, 1001, 1, 3).select(F.sin("id").alias("x"), F.lit(0.1).alias("y"))
    assert df.agg(pearson(F.col("y"), F.col("x"))).first()[0] is None


def test_pearson_matches_definition(spark):
    xs = [1.0, 2.0, 4.0, 7.0, None]
    ys = [2.0, 1.0, 5.0, 9.0, 3.0]
    df = spark.createDataFrame(list(zip(xs, ys)), "x double, y double")
    got = df.agg(pearson(F.col("y"), F.col("x"))).first()[0]
    px, py = xs[:4], ys[:4]
    mx, my = sum(px) / 4, sum(py) / 4
    cov = sum((a - mx) * (b - my) for a, b in zip(px, py))
    expected = cov / math.sqrt(sum((a - mx) ** 2 for a in px) * sum((b - my) ** 2 for b in py))
    assert math.isclose(got, expected, rel_tol=1e-12)
