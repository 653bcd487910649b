"""Stream of intraday price snapshots into hourly candles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import instant_to_utc_clock, seconds_since_epoch, utc_clock_from_offset_text
from tidemark.functions.numbers import nan_to_null
from tidemark.operators.filters import valid_prices
from tidemark.plans.incremental import PRICE_PARTITIONS, in_few_files, touched_partitions, with_partitions
from tidemark.plans.storage import Warehouse
from tidemark.sources.landing import Landing
from tidemark.streaming.runner import drain

CANDLES_TABLE = ("gold", "intraday_candles_stream")
DAY_MICROS = 24 * 3600 * 1_000_000


def snapshots(bars: DataFrame) -> DataFrame:
    """Bars that landed during the day they belong to, each as a candle of its own.

    ``date`` is the hour of landing as a UTC clock.
    """
    opened = seconds_since_epoch(utc_clock_from_offset_text(F.col("Date"))) * 1_000_000
    age = F.unix_micros("landed_at") - opened
    close = nan_to_null(F.col("Close"))
    at = F.struct("landed_at", close.alias("close"))
    hour = F.date_trunc("hour", instant_to_utc_clock(F.col("landed_at"))).cast("timestamp_ntz")
    return valid_prices(bars, "Close").where((age >= 0) & (age < DAY_MICROS) & close.isNotNull()).select(
        "ticker",
        hour.alias("date"),
        at.alias("first"),
        at.alias("last"),
        close.alias("high"),
        close.alias("low"),
        F.col("Volume").alias("day_volume"),
    )


def merge_candles(candles: DataFrame) -> DataFrame:
    """One candle per ticker and hour.  The order of merges and repeated ones make no difference."""
    return candles.groupBy("ticker", "date").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max("day_volume").alias("day_volume"),
    )


def run_intraday_candles(
    landing: Landing,
    warehouse: Warehouse,
    checkpoint: str,
    table: tuple[str, str] = CANDLES_TABLE,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Maintain hourly candles from bars that land during the trading day.

    A micro-batch rewrites only the years and buckets of tickers it touches.
    No state is kept outside the table and no row is dropped for arriving late.
    """

    def batch(rows: DataFrame, _epoch: int) -> None:
        landed = warehouse.materialize(with_partitions(merge_candles(snapshots(rows))))
        if not warehouse.exists(*table):
            warehouse.write_table(in_few_files(landed), *table, partition_by=PRICE_PARTITIONS)
            return
        stored = warehouse.read(*table).where(touched_partitions(landed))
        merged = warehouse.materialize(with_partitions(merge_candles(stored.unionByName(landed))))
        warehouse.merge_partitions(in_few_files(merged), *table, PRICE_PARTITIONS)

    drain(landing.stream("primary_bars", max_files_per_trigger), checkpoint, batch)
    return warehouse.read(*table).select(
        "ticker",
        F.timestamp_seconds(seconds_since_epoch(F.col("date"))).alias("hour"),
        F.col("first.close").alias("open"),
        "high",
        "low",
        F.col("last.close").alias("close"),
        "day_volume",
    )
