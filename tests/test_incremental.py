"""Incremental bronze and streams: any cutoff or arrival split gives the batch result."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tidemark.plans.bronze import load_bronze_macro, primary_bronze_rows
from tidemark.sources.landing import Landing
from tidemark import streaming

PRICE_KEY = ["date", "ticker", "open", "high", "low", "close", "volume"]


def rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def utc(*args):
    return F.lit(dt.datetime(*args, tzinfo=dt.timezone.utc))


def _split_landing(src: str, table: str, parts: int) -> tuple[str, list[str]]:
    """Copy one landed table into a folder of ``parts`` part files in a new landing folder."""
    root = tempfile.mkdtemp(prefix="tidemark-landing-")
    data = pq.read_table(os.path.join(src, f"{table}.parquet"))
    step = -(-data.num_rows // parts)
    os.makedirs(os.path.join(root, f"{table}.parquet"))
    files = [os.path.join(root, f"{table}.parquet", f"part-{i}.parquet") for i in range(parts)]
    for i, file in enumerate(files):
        pq.write_table(data.slice(i * step, step), file)
    for name in ("ticker_catalog", "indicator_catalog"):
        pq.write_table(pq.read_table(os.path.join(src, f"{name}.parquet")), os.path.join(root, f"{name}.parquet"))
    return root, files


def test_price_stream_survives_restart(spark, sf0001, warehouse):
    root, files = _split_landing(sf0001, "primary_bars", 2)
    hidden = os.path.join(tempfile.mkdtemp(prefix="tidemark-pending-"), "part1")
    os.rename(files[1], hidden)  # the second half has not landed yet
    ckpt = os.path.join(warehouse.root, "_ckpt")
    landing = Landing(spark, root)
    streaming.run_primary_bars_bronze(landing, warehouse, ckpt)
    os.rename(hidden, files[1])  # it lands; the stream restarts from its checkpoint
    got = streaming.run_primary_bars_bronze(landing, warehouse, ckpt)
    expected = primary_bronze_rows(Landing(spark, sf0001).primary_bars)
    assert rows(got, PRICE_KEY) == rows(expected, PRICE_KEY)


def test_invalid_close_counts_do_not_double_count(spark, sf0001, warehouse):
    root, files = _split_landing(sf0001, "primary_bars", 3)
    ckpt = os.path.join(warehouse.root, "_ckpt_counts")
    landing = Landing(spark, root)
    streaming.run_invalid_close_counts(landing, warehouse, ckpt, max_files_per_trigger=1)
    got = streaming.run_invalid_close_counts(landing, warehouse, ckpt)  # restart with nothing new
    bars = Landing(spark, sf0001).primary_bars
    close = F.col("Close")
    expected = bars.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(close.isNull() | F.isnan(close)).alias("missing_close"),
        F.count_if(~F.isnan(close) & (close <= 0)).alias("nonpositive_close"),
    )
    cols = ["ticker", "rows", "missing_close", "nonpositive_close"]
    assert rows(got, cols) == rows(expected, cols)


def test_indicator_stream_survives_restart(spark, odd, warehouse):
    from tidemark.plans.bronze import load_bronze_macro

    root, files = _split_landing(odd, "indicator_payloads", 2)
    hidden = os.path.join(tempfile.mkdtemp(prefix="tidemark-pending-"), "part1")
    os.rename(files[1], hidden)
    ckpt = os.path.join(warehouse.root, "_ckpt_macro")
    landing = Landing(spark, root)
    streaming.run_indicator_payloads_bronze(landing, warehouse, ckpt)
    os.rename(hidden, files[1])
    got = streaming.run_indicator_payloads_bronze(landing, warehouse, ckpt)
    source = Landing(spark, odd)
    expected = load_bronze_macro(source.indicator_payloads, source.indicator_catalog).rows
    cols = ["date", "series", "value"]
    assert rows(got, cols) == rows(expected, cols)


def test_gold_stream_matches_batch_gold(spark, sf0001, warehouse):
    from tidemark.plans import models

    root, files = _split_landing(sf0001, "primary_bars", 2)
    hidden = os.path.join(tempfile.mkdtemp(prefix="tidemark-pending-"), "part1")
    os.rename(files[1], hidden)
    ckpt = os.path.join(warehouse.root, "_ckpt_gold")
    landing = Landing(spark, root)
    streaming.run_gold_market_daily(landing, warehouse, ckpt)
    os.rename(hidden, files[1])
    got = streaming.run_gold_market_daily(landing, warehouse, ckpt)
    source = Landing(spark, sf0001)
    expected = models.gold_market_daily(
        models.stg_market_prices(primary_bronze_rows(source.primary_bars)), source.ticker_catalog
    )
    cols = ["date", "ticker", "company_name", "sector", "close", "volume", "daily_return", "sma_7", "sma_30"]
    assert rows(got, cols) == rows(expected, cols)


def stored_files(warehouse, layer, name) -> dict[str, set[str]]:
    """The data files of each partition folder of a table."""
    root = warehouse.location(layer, name).removeprefix("file:")
    return {folder: {f for f in files if f.endswith(".parquet")} for folder, _, files in os.walk(root) if "bucket=" in folder}


def test_a_late_bar_rewrites_one_bucket_of_one_year(spark, sf0001, warehouse):
    from tidemark.plans import models

    root, _ = _split_landing(sf0001, "primary_bars", 1)
    landing, ckpt = Landing(spark, root), os.path.join(warehouse.root, "_ckpt_late")
    streaming.run_gold_market_daily(landing, warehouse, ckpt)
    tables = [("bronze", "primary_prices_stream"), ("gold", "gold_market_daily_stream")]
    before = [stored_files(warehouse, *table) for table in tables]
    bars = pq.read_table(os.path.join(sf0001, "primary_bars.parquet")).to_pylist()
    # A revision made up for the test: the close of one bar early in a year, landed much later.
    old = min((b for b in bars if b["Date"].startswith("2022-02") and (b["Close"] or 0) > 0), key=lambda b: (b["ticker"], b["Date"]))
    late = old | {"Close": old["Close"] * 1.5, "landed_at": dt.datetime(2027, 1, 9)}
    part = os.path.join(root, "primary_bars.parquet", "late.parquet")
    pq.write_table(pa.Table.from_pylist([late], pq.read_schema(os.path.join(sf0001, "primary_bars.parquet"))), part)
    got = streaming.run_gold_market_daily(landing, warehouse, ckpt)
    for table, files in zip(tables, before):
        now = stored_files(warehouse, *table)
        assert len([folder for folder in now if now[folder] != files.get(folder)]) == 1
    expected = models.gold_market_daily(models.stg_market_prices(primary_bronze_rows(landing.primary_bars)), landing.ticker_catalog)
    cols = ["date", "ticker", "company_name", "sector", "close", "volume", "daily_return", "sma_7", "sma_30"]
    assert rows(got, cols) == rows(expected, cols)
