"""Streams over landed primary-feed bars."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import seconds_since_epoch, wall_clock_from_offset_text
from tidemark.plans import models
from tidemark.plans.bronze import DEFAULT_START_DATE
from tidemark.operators.filters import history_window, valid_prices
from tidemark.plans.incremental import (
    PRICE_PARTITIONS,
    in_few_files,
    merge_primary_bars,
    read_primary_bronze,
    touched_partitions,
    with_partitions,
)
from tidemark.plans.storage import Warehouse
from tidemark.schemas import GOLD_MARKET_COLUMNS, PRICE_COLUMNS
from tidemark.sources.landing import Landing
from tidemark.sources.price_feeds import normalize_primary_bars
from tidemark.streaming.runner import drain

STREAM_PRIMARY_TABLE = ("bronze", "primary_prices_stream")
STREAM_GOLD_TABLE = ("gold", "gold_market_daily_stream")
LATEST_CLOSE_TABLE = ("ops", "latest_close")
INVALID_CLOSE_TABLE = ("ops", "invalid_close_counts")

# Rows before a row that its longest moving average covers.
REACH = 29


def run_primary_bars_bronze(
    landing: Landing,
    warehouse: Warehouse,
    checkpoint: str,
    start_date: str = DEFAULT_START_DATE,
    table: tuple[str, str] = STREAM_PRIMARY_TABLE,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Maintain primary bronze bars from landed rows; newest landing per bar wins.

    Late rows (landed days or months after their date) still replace older
    landings: the merge compares landing times, never arrival order, and no
    watermark drops anything.
    """

    def batch(rows: DataFrame, epoch: int) -> None:
        merge_primary_bars(warehouse, rows, start_date, table, batch_id=_batch_id(checkpoint, epoch))

    drain(landing.stream("primary_bars", max_files_per_trigger), checkpoint, batch)
    return read_primary_bronze(warehouse, table)


def _batch_id(checkpoint: str, epoch: int) -> str:
    """Stable id of one micro-batch: the same after a restart from the same checkpoint."""
    return f"{zlib.crc32(checkpoint.encode()):08x}:{epoch}"


def _around(silver: DataFrame, changed: DataFrame) -> DataFrame:
    """The rows of changed tickers that a change can affect, and those needed to compute them.

    ``changed`` has the ``first`` and ``last`` changed date of each ticker.
    These are the rows between both, and REACH more on either side.  The limit
    applies before the shuffle, so long histories are read but not moved.
    """
    rows = silver.join(changed, "ticker")
    at, first, last = (seconds_since_epoch(F.col(c)) for c in ("date", "first", "last"))
    rows = rows.withColumn("distance", F.when(at < first, at - first).when(at > last, at - last).otherwise(0))
    nearest = Window.partitionBy("ticker", F.signum("distance")).orderBy(F.abs("distance"))
    return rows.withColumn("place", F.dense_rank().over(nearest)).where(F.col("place") <= REACH).select(*silver.columns)


def run_gold_market_daily(
    landing: Landing,
    warehouse: Warehouse,
    checkpoint: str,
    start_date: str = DEFAULT_START_DATE,
    bronze_table: tuple[str, str] = STREAM_PRIMARY_TABLE,
    gold_table: tuple[str, str] = STREAM_GOLD_TABLE,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep gold market rows current as primary bars land.

    Each micro-batch merges into primary bronze.  A late or revised bar changes
    its own gold row and the returns and averages of up to 29 rows after it, so
    only these are computed again, and only their years and buckets of tickers
    are written.
    """
    dimension = landing.ticker_catalog

    def batch(rows: DataFrame, epoch: int) -> None:
        merge_primary_bars(warehouse, rows, start_date, bronze_table, batch_id=_batch_id(checkpoint, epoch))
        bars = with_partitions(history_window(normalize_primary_bars(rows), start_date))
        changed = warehouse.materialize(bars.groupBy("ticker").agg(F.min("date").alias("first"), F.max("date").alias("last")))
        buckets = [r["bucket"] for r in bars.select("bucket").distinct().collect()]  # at most BUCKETS
        bronze = valid_prices(warehouse.read(*bronze_table).where(F.col("bucket").isin(buckets))).select(*PRICE_COLUMNS)
        silver = models.stg_market_prices(_around(bronze, changed), cluster_by_ticker=True)
        gold = with_partitions(models.gold_market_daily(silver, dimension)).join(changed, "ticker")
        gold = warehouse.materialize(gold.where("date >= first").drop("first", "last"))
        # A row without a date for each partition, so that one left empty is overwritten too.
        places = warehouse.materialize(bars.select(*PRICE_PARTITIONS).union(gold.select(*PRICE_PARTITIONS)).distinct())
        merged = gold.unionByName(places, allowMissingColumns=True)
        if not warehouse.exists(*gold_table):
            warehouse.write_table(in_few_files(merged), *gold_table, partition_by=PRICE_PARTITIONS)
        else:
            stored = warehouse.read(*gold_table).where(F.col("date").isNotNull()).where(touched_partitions(places))
            replaced = stored.join(changed, "ticker").where("date BETWEEN first AND last").select("ticker", "date")
            gone = replaced.union(gold.select("ticker", "date")).distinct()
            merged = merged.unionByName(stored.join(gone, ["ticker", "date"], "left_anti"))
            warehouse.merge_partitions(in_few_files(warehouse.materialize(merged)), *gold_table, partition_by=PRICE_PARTITIONS)

    drain(landing.stream("primary_bars", max_files_per_trigger), checkpoint, batch)
    return warehouse.read(*gold_table).where(F.col("date").isNotNull()).select(*GOLD_MARKET_COLUMNS)


def run_latest_close(
    landing: Landing,
    warehouse: Warehouse,
    checkpoint: str,
    table: tuple[str, str] = LATEST_CLOSE_TABLE,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per ticker, the bar at its greatest date, from the newest landing of that date.

    A streaming aggregate keeps one struct per ticker in the state store;
    the complete result (one row per ticker) replaces the table each batch.
    """
    bars = landing.stream("primary_bars", max_files_per_trigger).select(
        "ticker",
        wall_clock_from_offset_text(F.col("Date")).alias("date"),
        "landed_at",
        F.col("Close").alias("close"),
    )
    latest = bars.groupBy("ticker").agg(F.max(F.struct("date", "landed_at", "close")).alias("_last"))

    def batch(result: DataFrame, _epoch: int) -> None:
        out = result.select("ticker", "_last.date", "_last.close", "_last.landed_at")
        warehouse.write_table(out, *table)

    drain(latest, checkpoint, batch, output_mode="complete")
    return warehouse.read(*table)


def run_invalid_close_counts(
    landing: Landing,
    warehouse: Warehouse,
    checkpoint: str,
    table: tuple[str, str] = INVALID_CLOSE_TABLE,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running per-ticker counts of landed rows and of missing or non-positive closes."""
    close = F.col("Close")
    counts = (
        landing.stream("primary_bars", max_files_per_trigger)
        .groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(close.isNull() | F.isnan(close)).alias("missing_close"),
            F.count_if(~F.isnan(close) & (close <= 0)).alias("nonpositive_close"),
        )
    )

    def batch(result: DataFrame, _epoch: int) -> None:
        warehouse.write_table(result, *table)

    drain(counts, checkpoint, batch, output_mode="complete")
    return warehouse.read(*table)
