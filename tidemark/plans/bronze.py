"""Bronze: landed feeds to the two long tables of observations and bars.

* Macro: for each catalogued series, the latest fetch of its code is parsed
  into ``date, series, value`` rows.  A rejected latest fetch gives the
  series no rows and is recorded with its reason.
* Prices: primary-feed bars, newest landing per ``(ticker, date)`` with
  repeats kept; tickers the primary feed lacks take their latest fallback
  fetch.  Sources never mix within a ticker.

Both loads return the rows together with the rejected fetches, so a caller
can publish both and refuse to replace a table with an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.dedup import keep_latest_rows
from tidemark.operators.filters import history_window
from tidemark.plans.storage import is_empty
from tidemark.schemas import MACRO_COLUMNS, PRICE_COLUMNS
from tidemark.sources.fetches import latest_fetch_per_key
from tidemark.sources.indicator_feed import judge_indicator_fetches, parse_indicator_fetches
from tidemark.sources.price_feeds import judge_fallback_fetches, normalize_primary_bars, parse_fallback_fetches

DEFAULT_START_DATE = "2019-01-01"

REJECTED_COLUMNS = ["feed", "source_key", "landed_at", "reason"]


@dataclass
class BronzeLoad:
    """Rows to publish and the fetches that were consulted: rejected and (macro only) accepted.

    ``inputs`` give ``rows`` at least one row each if they have any themselves,
    and are cheaper to look into.
    """

    rows: DataFrame
    rejected: DataFrame
    accepted: DataFrame | None = None
    inputs: Sequence[DataFrame] = ()

    def is_empty(self) -> bool:
        """Whether there are no rows to publish, reading at most one of each input."""
        return all(is_empty(df) for df in self.inputs or (self.rows,))


# ------------------------------------------------------------------ macro


def catalogued_fetches(fetches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fetches whose code is in the catalog, labelled with the series name."""
    names = catalog.select("code", "series").where(F.col("code").isNotNull())
    return fetches.join(names, "code", "inner")


def latest_catalogued_fetches(fetches: DataFrame, catalog: DataFrame) -> DataFrame:
    """The latest fetch of every catalogued code, labelled with its series."""
    codes = catalog.select("code").where(F.col("code").isNotNull()).distinct()
    latest = latest_fetch_per_key(fetches.join(codes, "code", "left_semi"), ["code"])
    return catalogued_fetches(latest, catalog)


def load_bronze_macro(fetches: DataFrame, catalog: DataFrame, start_date: str = DEFAULT_START_DATE) -> BronzeLoad:
    """Bronze macro rows ``date, series, value`` and the rejected series."""
    latest = latest_catalogued_fetches(fetches, catalog)
    rows = parse_indicator_fetches(latest, keep=["series"])
    rows = history_window(rows, start_date).select(*MACRO_COLUMNS)
    judged = judge_indicator_fetches(latest)
    rejected = judged.where(F.col("reason").isNotNull()).select(
        F.lit("indicator").alias("feed"), F.col("series").alias("source_key"), "landed_at", "reason"
    )
    return BronzeLoad(rows, rejected, judged.where(F.col("reason").isNull()).select("series", "landed_at"))


# ----------------------------------------------------------------- prices


def primary_bronze_rows(bars: DataFrame, start_date: str = DEFAULT_START_DATE, keep_landed_at: bool = False) -> DataFrame:
    """Primary part of bronze prices: newest landing per ``(ticker, date)``, repeats kept.

    The bars are scanned once; see :func:`tidemark.operators.dedup.keep_latest_rows`.
    """
    normalized = history_window(normalize_primary_bars(bars, keep_landed_at=True), start_date)
    kept = keep_latest_rows(normalized, ["ticker", "date"])
    return kept if keep_landed_at else kept.drop("landed_at")


def primary_tickers(bars: DataFrame, start_date: str = DEFAULT_START_DATE) -> DataFrame:
    """Tickers with a primary bar dated on or after ``start_date``, whatever its prices.

    Landing selection never removes a ticker, so only the ticker and date
    columns are read.
    """
    return history_window(normalize_primary_bars(bars), start_date).select("ticker").distinct()


def fallback_candidates(fallback_fetches: DataFrame, primary_keys: DataFrame) -> DataFrame:
    """Latest fallback fetch of each ticker absent from ``primary_keys``."""
    primary_tickers = primary_keys.select("ticker").distinct()
    latest = latest_fetch_per_key(fallback_fetches.join(primary_tickers, "ticker", "left_anti"), ["ticker"])
    return latest


def load_bronze_prices(
    bars: DataFrame,
    fallback_fetches: DataFrame,
    start_date: str = DEFAULT_START_DATE,
) -> BronzeLoad:
    """Bronze price rows ``date, ticker, open .. volume`` and the skipped tickers."""
    primary = primary_bronze_rows(bars, start_date)
    candidates = fallback_candidates(fallback_fetches, primary_tickers(bars, start_date))
    fallback = parse_fallback_fetches(candidates, start_date, keep=["ticker"])
    rows = primary.select(*PRICE_COLUMNS).unionByName(fallback.select(*PRICE_COLUMNS))
    rejected = (
        judge_fallback_fetches(candidates)
        .where(F.col("reason").isNotNull())
        .select(F.lit("fallback").alias("feed"), F.col("ticker").alias("source_key"), "landed_at", "reason")
    )
    # The newest landing of a bar exists if any does, so no bars need comparing.
    landed = history_window(normalize_primary_bars(bars, keep_landed_at=True), start_date).where("landed_at IS NOT NULL")
    return BronzeLoad(rows, rejected, inputs=(landed, fallback))


def source_decisions(
    bars: DataFrame,
    fallback_fetches: DataFrame,
    ticker_catalog: DataFrame,
    start_date: str = DEFAULT_START_DATE,
) -> DataFrame:
    """Per ticker: ``source`` ('primary', 'fallback' or 'none') and bronze ``rows``.

    Tickers come from every feed and the company dimension, compared
    exactly.  A ticker is 'primary' when it has a primary bar on or after the
    start date, whatever its prices.
    """
    primary = primary_bronze_rows(bars, start_date)
    candidates = fallback_candidates(fallback_fetches, primary_tickers(bars, start_date))
    fallback = parse_fallback_fetches(candidates, start_date, keep=["ticker"])
    primary_counts = primary.groupBy("ticker").agg(F.count(F.lit(1)).alias("p_rows"))
    fallback_counts = fallback.groupBy("ticker").agg(F.count(F.lit(1)).alias("f_rows"))
    tickers = (
        bars.select("ticker")
        .unionByName(fallback_fetches.select("ticker"))
        .unionByName(ticker_catalog.select("ticker"))
        .where(F.col("ticker").isNotNull())
        .distinct()
    )
    joined = tickers.join(primary_counts, "ticker", "left").join(fallback_counts, "ticker", "left")
    source = (
        F.when(F.col("p_rows") > 0, F.lit("primary"))
        .when(F.col("f_rows") > 0, F.lit("fallback"))
        .otherwise(F.lit("none"))
    )
    rows = F.coalesce(F.col("p_rows"), F.col("f_rows"), F.lit(0)).cast("bigint")
    return joined.select("ticker", source.alias("source"), rows.alias("rows"))
