"""Structured Streaming versions of the incremental jobs.

Every stream keeps its progress in a checkpoint location, so a restart
neither loses nor repeats input.  Sinks are written with ``foreachBatch``
into warehouse tables using idempotent merges (a retried micro-batch
rewrites the same partitions with the same rows) or, for small aggregate
results, complete-mode overwrites.
"""

from tidemark.streaming.bars import (
    run_primary_bars_bronze,
    run_gold_market_daily,
    run_latest_close,
    run_invalid_close_counts,
)
from tidemark.streaming.candles import run_intraday_candles
from tidemark.streaming.indicators import run_indicator_payloads_bronze

# Names how streams store their tables; a stream starts over when this changes.
LAYOUT = "year, bucket"

__all__ = [
    "LAYOUT",
    "run_primary_bars_bronze",
    "run_gold_market_daily",
    "run_latest_close",
    "run_invalid_close_counts",
    "run_indicator_payloads_bronze",
    "run_intraday_candles",
]
