"""Primary-feed price bars and fallback-feed price payloads.

The two feeds keep different clocks.  The primary feed gives a local wall
time with a UTC offset; the bronze date keeps the wall clock and drops the
offset.  The fallback feed gives epoch seconds; the bronze date is that
instant as a zone-less UTC clock, not truncated to the day.  Both
conversions are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.dates import epoch_seconds_to_utc_clock, wall_clock_from_offset_text
from tidemark.functions.numbers import nan_to_null
from tidemark.functions.strings import is_one_json_value


def normalize_primary_bars(bars: DataFrame, keep_landed_at: bool = False) -> DataFrame:
    """Primary-feed rows in the bronze layout ``date, ticker, open .. volume``.

    Every row is kept (all landings and repeats); the ticker is copied
    exactly; NaN prices become null.  ``keep_landed_at`` appends the landing
    time for the jobs that pick the newest landing.
    """
    cols = [
        wall_clock_from_offset_text(F.col("Date")).alias("date"),
        F.col("ticker"),
        nan_to_null(F.col("Open")).alias("open"),
        nan_to_null(F.col("High")).alias("high"),
        nan_to_null(F.col("Low")).alias("low"),
        nan_to_null(F.col("Close")).alias("close"),
        F.col("Volume").alias("volume"),
    ]
    if keep_landed_at:
        cols.append(F.col("landed_at"))
    return bars.select(*cols)


def _price_history(payload: Column) -> Column:
    document = F.from_json(payload, schemas.FALLBACK_DOCUMENT)
    # A NaN price is not strict JSON, yet such a payload loads.
    strict = F.regexp_replace(payload, r":\s*NaN\b", ":null")
    # get(..., 0) is null-safe on an empty or missing results array.
    return F.when(is_one_json_value(strict), F.get(document["results"], 0)["historicalDataPrice"])


def fallback_rejection(payload: Column, history: Column) -> Column:
    """Rejection reason of one fallback fetch, or null when it has bars.

    ``null`` (payload missing), ``malformed`` (not valid JSON) or
    ``no_results`` (``results[0].historicalDataPrice`` missing or empty).
    """
    well_formed = is_one_json_value(F.regexp_replace(payload, r":\s*NaN\b", ":null"))
    return F.when(payload.isNull(), F.lit("null")).when(
        F.coalesce(F.size(history), F.lit(0)) <= 0,
        F.when(well_formed, F.lit("no_results")).otherwise(F.lit("malformed")),
    )


def judge_fallback_fetches(fetches: DataFrame, with_reason: bool = True) -> DataFrame:
    """Add ``history`` (parsed bars) and, optionally, ``reason``."""
    parsed = fetches.withColumn("history", _price_history(F.col("payload")))
    if not with_reason:
        return parsed
    return parsed.withColumn("reason", fallback_rejection(F.col("payload"), F.col("history")))


def parse_fallback_fetches(fetches: DataFrame, start_date: str | None, keep: list[str] | None = None) -> DataFrame:
    """Fallback fetches to bars ``*keep, date, open .. volume`` from ``start_date`` on.

    A null, non-JSON or bar-less fetch gives no rows and never fails the
    job.  Only the first ``results`` entry is read.
    """
    keep = keep if keep is not None else ["ticker", "landed_at"]
    parsed = judge_fallback_fetches(fetches, with_reason=False)
    exploded = parsed.select(*keep, F.inline("history"))
    bars = exploded.select(
        *keep,
        epoch_seconds_to_utc_clock(F.col("date")).alias("date"),
        nan_to_null(F.col("open")).alias("open"),
        nan_to_null(F.col("high")).alias("high"),
        nan_to_null(F.col("low")).alias("low"),
        nan_to_null(F.col("close")).alias("close"),
        nan_to_null(F.col("volume")).try_cast("bigint").alias("volume"),
    )
    if start_date is not None:
        bars = bars.where(F.col("date") >= start_of_day(start_date))
    return bars


def start_of_day(day: str) -> Column:
    """Midnight of an ISO day as a zone-less timestamp."""
    return F.to_date(F.lit(day)).cast("timestamp_ntz")
