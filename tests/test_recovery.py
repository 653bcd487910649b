"""Empty inputs, restarts, revisions and run records of the warehouse jobs."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.functions.dates import wall_clock_from_offset_text
from tidemark.functions.numbers import lenient_number
from tidemark.operators.reporting import latest_run_id, run_summary
from tidemark.plans.refresh import EmptyBronzeError
from tidemark.sources.indicator_feed import judge_indicator_fetches
from tidemark.sources.price_feeds import judge_fallback_fetches


def landing_copy(source: str) -> str:
    root = tempfile.mkdtemp(prefix="tidemark-landing-")
    for name in os.listdir(source):
        if name.split(".")[0] in ("indicator_catalog", "indicator_payloads", "primary_bars", "fallback_payloads", "ticker_catalog"):
            shutil.copyfile(os.path.join(source, name), os.path.join(root, name))
    return root


def test_macro_load_refuses_an_empty_feed_and_keeps_the_table(spark, sf0001):
    before = jobs.bronze_macro_load(spark, sf0001).count()
    root = landing_copy(sf0001)
    path = os.path.join(root, "indicator_payloads.parquet")
    fetches = pq.read_table(path)
    pq.write_table(fetches.slice(0, 0), path)
    with pytest.raises(EmptyBronzeError):
        jobs.bronze_macro_load(spark, root)
    pq.write_table(fetches.set_column(2, "payload", pa.array(["no json"] * len(fetches))), path)
    with pytest.raises(EmptyBronzeError):
        jobs.bronze_macro_load(spark, root)
    assert {r.reason for r in spark.table("ops.macro_quarantine").collect()} == {"malformed"}
    assert before > 0
    assert spark.table("bronze.macro_indicators").count() == before


def test_stream_reads_parts_and_goes_on_after_a_stop(spark, sf0001):
    root = landing_copy(sf0001)
    path = os.path.join(root, "primary_bars.parquet")
    bars = pq.read_table(path)
    os.remove(path)
    os.mkdir(path)
    half = len(bars) // 2
    pq.write_table(bars.slice(0, half), os.path.join(path, "part-0.parquet"))
    first = jobs.stream_invalid_close_counts(spark, root).agg(F.sum("rows")).first()[0]
    pq.write_table(bars.slice(half), os.path.join(path, "part-1.parquet"))
    second = jobs.stream_invalid_close_counts(spark, root).agg(F.sum("rows")).first()[0]
    assert (first, second) == (half, len(bars))


def test_stream_starts_over_when_a_single_file_feed_is_replaced(spark, sf0001):
    root = landing_copy(sf0001)
    path = os.path.join(root, "primary_bars.parquet")
    bars = pq.read_table(path)
    pq.write_table(bars.slice(0, 100), path)
    assert jobs.stream_invalid_close_counts(spark, root).agg(F.sum("rows")).first()[0] == 100
    pq.write_table(bars, path)
    assert jobs.stream_invalid_close_counts(spark, root).agg(F.sum("rows")).first()[0] == len(bars)
    assert jobs.stream_invalid_close_counts(spark, root).agg(F.sum("rows")).first()[0] == len(bars)


def test_gold_stream_drops_a_bar_revised_to_an_invalid_close(spark, sf0001):
    root = landing_copy(sf0001)
    path = os.path.join(root, "primary_bars.parquet")
    bars = pq.read_table(path)
    one = bars.filter(pc.and_(pc.greater(bars["Close"], 0), pc.greater(bars["Date"], "2020"))).slice(0, 1)
    os.remove(path)
    os.mkdir(path)
    pq.write_table(one, os.path.join(path, "part-0.parquet"))
    assert jobs.stream_gold_market_daily(spark, root).count() == 1
    later = pa.array([one["landed_at"][0].as_py() + dt.timedelta(days=1)], one.schema.field("landed_at").type)
    revised = one.set_column(one.schema.get_field_index("Close"), "Close", pa.array([0.0]))
    revised = revised.set_column(one.schema.get_field_index("landed_at"), "landed_at", later)
    pq.write_table(revised.cast(one.schema), os.path.join(path, "part-1.parquet"))
    assert jobs.stream_gold_market_daily(spark, root).count() == 0


@pytest.mark.parametrize("cutoff", ["2000-01-01", "2026-12-01", "2040-01-01"])
def test_price_upsert_works_for_any_cutoff(spark, sf0001, cutoff):
    got = jobs.bronze_prices_upsert(spark, sf0001, cutoff=cutoff).count()
    assert got == jobs.bronze_prices_upsert(spark, sf0001).count() > 0


def test_full_refresh_records_nodes_for_the_run_summary(spark, odd):
    jobs.full_refresh(spark, odd, on_failure="continue")
    every_run = spark.table("ops.node_results")
    nodes = every_run.join(latest_run_id(every_run), "run_id", "left_semi")
    assert nodes.where("unique_id LIKE 'seed.%'").count() == 1
    summary = run_summary(nodes).first()
    assert (summary["models_total"], summary["models_succeeded"], summary["tests_total"]) == (5, 5, 21)
    age = nodes.select(F.unix_timestamp(F.current_timestamp()) - F.unix_timestamp("completed_at")).first()[0]
    assert 0 <= age < 600


def test_texts_are_read_whole(spark):
    # Texts with a wrong ending, made up for the test.
    clocks = ["2020-01-02 10:00:00.500-03:00", "2020-01-02 10:00:00junk"]
    found = spark.createDataFrame([(c,) for c in clocks], "t string").select(wall_clock_from_offset_text(F.col("t"))).collect()
    assert [r[0] for r in found] == [dt.datetime(2020, 1, 2, 10, 0, 0, 500000), None]
    numbers = spark.createDataFrame([("1.5\n",), ("1.5",)], "t string").select(lenient_number(F.col("t"))).collect()
    assert [r[0] for r in numbers] == [None, 1.5]
    macro = spark.createDataFrame([('[{"data":"01/02/2020","valor":"1"}]' + end,) for end in ("", " \n", " x", " x]", "[]", ',"b":[]', ",[]")], "payload string")
    assert [r.reason for r in judge_indicator_fetches(macro).collect()] == [None, None] + ["malformed"] * 5
    bars = '{"results":[{"historicalDataPrice":[{"date":1577966400,"close":NaN}]}]}'
    prices = spark.createDataFrame([(bars,), (bars + "x",), (bars + " junk}",), (bars + "{}",), ('{"results":[]}',)], "payload string")
    assert [r.reason for r in judge_fallback_fetches(prices).collect()] == [None, "malformed", "malformed", "malformed", "no_results"]


def test_a_build_that_fails_is_recorded_and_then_raised(spark, odd, monkeypatch):
    def broken(*_args):
        raise RuntimeError("no gold")

    monkeypatch.setattr("tidemark.plans.refresh.build_gold_market_daily", broken)
    nodes = {r.unique_id: r for r in jobs.build_run_results(spark, odd).collect()}
    assert len(nodes) == 27
    assert (nodes["model.gold_market_daily"].status, nodes["model.gold_market_daily"].message) == ("error", "no gold")
    assert nodes["model.gold_macro_market_correlation"].status == "skipped"
    assert nodes["test.not_null:gold_market_daily:date"].status == "skipped"
    with pytest.raises(RuntimeError, match="no gold"):
        jobs.full_refresh(spark, odd, on_failure="continue")
