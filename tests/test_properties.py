"""Properties: results do not depend on input order or partitioning; the fill is idempotent."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.operators.timeseries import forward_fill
from tidemark.plans import models

PRICE_DDL = "date timestamp_ntz, ticker string, open double, high double, low double, close double, volume bigint"

bars = st.lists(
    st.tuples(
        st.integers(0, 6),                                   # day offset
        st.sampled_from(["A.SA", "B.SA", "a.sa"]),           # ticker, case kept
        st.one_of(st.none(), st.floats(-5, 50, allow_nan=False).map(lambda v: round(v, 2))),
        st.integers(0, 3),                                   # volume
    ),
    min_size=1,
    max_size=25,
)


def _rows(spark, items, seed: int, parts: int):
    shuffled = list(items)
    random.Random(seed).shuffle(shuffled)
    data = [(dt.datetime(2024, 1, 1) + dt.timedelta(days=d), t, c, c, c, c, v) for d, t, c, v in shuffled]
    return spark.createDataFrame(data, PRICE_DDL).repartition(parts)


@settings(max_examples=15, deadline=None)
@given(items=bars, seed=st.integers(0, 1000), parts=st.integers(1, 5))
def test_silver_and_gold_ignore_order_and_partitioning(spark, items, seed, parts):
    dim = spark.createDataFrame([("A.SA", "Alpha", None)], "ticker string, company_name string, sector string")

    def run(df):
        daily = models.gold_market_daily(models.stg_market_prices(df), dim)
        return sorted((tuple(r) for r in daily.collect()), key=repr)

    assert run(_rows(spark, items, 0, 1)) == run(_rows(spark, items, seed, parts))


@settings(max_examples=10, deadline=None)
@given(values=st.lists(st.one_of(st.none(), st.floats(-1, 1, allow_nan=False)), min_size=1, max_size=20))
def test_fill_is_idempotent(spark, values):
    df = spark.createDataFrame(
        [(dt.datetime(2020, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(values)],
        "date timestamp_ntz, v double",
    )
    once = df.select("date", forward_fill("v").alias("v"))
    twice = once.select("date", forward_fill("v").alias("v"))
    assert sorted(once.collect()) == sorted(twice.collect())
    last, expected = None, []
    for v in values:
        last = v if v is not None else last
        expected.append(last)
    assert [r["v"] for r in once.orderBy("date").collect()] == expected
