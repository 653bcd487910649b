"""Silver and gold models as DataFrame functions, and the pipeline that wires them.

Target physical plans:

* Prices: bronze bars are hash-partitioned by ticker once; the per-key
  de-duplication, the dimension join (broadcast when measured small) and the
  return/moving-average windows all reuse that partitioning, so the whole
  gold market model costs one exchange after bronze.  Per-ticker partitions
  are bounded by the length of the calendar, because bronze already keeps
  only the final landing of each bar.
* Macro: de-duplication and the pivot are distributed aggregates; the fill
  and the FX change run over the pivoted table, one row per date.
* Correlation: partial and final aggregation by date on both sides, a join
  of two calendar-sized tables, then one global aggregate.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.aggregates import basket_return, correlation_summary
from tidemark.operators.dedup import keep_one_per_key
from tidemark.operators.filters import complete_pairs, drop_null_observations, valid_prices
from tidemark.operators.joins import align_on_key, enrich_with_dimension
from tidemark.operators.timeseries import forward_fill, moving_average, pivot_series, previous_ratio
from tidemark.plans.bronze import DEFAULT_START_DATE, BronzeLoad, load_bronze_macro, load_bronze_prices
from tidemark.schemas import (
    CORE_SERIES,
    EXCHANGE_RATE,
    GOLD_MACRO_COLUMNS,
    GOLD_MARKET_COLUMNS,
    INFLATION,
    MACRO_COLUMNS,
    POLICY_RATE,
    PRICE_COLUMNS,
)
from tidemark.sources.landing import Landing
from tidemark.sources.seed import load_seed_csv

# Survivor order among rows sharing a key (ascending, nulls last).
MACRO_TIE_BREAK = ["value"]
PRICE_TIE_BREAK = ["close", "volume", "open", "high", "low"]

# ----------------------------------------------------------------- silver


def stg_macro_indicators(bronze_macro: DataFrame) -> DataFrame:
    """Non-null observations, one per ``(date, series)``; the null filter runs first."""
    return dedup_macro(drop_null_observations(bronze_macro))


def dedup_macro(macro: DataFrame) -> DataFrame:
    """One row per ``(date, series)`` without removing nulls first."""
    return keep_one_per_key(macro, ["date", "series"], MACRO_TIE_BREAK).select(*MACRO_COLUMNS)


def stg_market_prices(bronze_prices: DataFrame, cluster_by_ticker: bool = False) -> DataFrame:
    """Bars with a valid close, one whole bar per ``(date, ticker)``; the filter runs first."""
    return dedup_prices(valid_prices(bronze_prices), cluster_by_ticker)


def dedup_prices(prices: DataFrame, cluster_by_ticker: bool = False) -> DataFrame:
    """One whole bar per ``(date, ticker)``, columns never mixed across rows."""
    cluster = ["ticker"] if cluster_by_ticker else None
    return keep_one_per_key(prices, ["ticker", "date"], PRICE_TIE_BREAK, cluster_by=cluster).select(*PRICE_COLUMNS)


# ------------------------------------------------------------------- gold


def macro_pivot(stg_macro: DataFrame) -> DataFrame:
    """One row per date with the three core series as columns, unfilled."""
    return pivot_series(stg_macro, CORE_SERIES).select("date", *CORE_SERIES)


def gold_macro_wide(stg_macro: DataFrame) -> DataFrame:
    """Policy rate and FX as reported; inflation carried forward from its last reading."""
    pivoted = macro_pivot(stg_macro)
    return pivoted.select(
        "date",
        POLICY_RATE,
        EXCHANGE_RATE,
        forward_fill(INFLATION).alias("ipca_monthly_last_known"),
    ).select(*GOLD_MACRO_COLUMNS)


def ticker_dimension(ticker_catalog: DataFrame) -> DataFrame:
    """The company dimension as loaded: every row, strings untouched."""
    return ticker_catalog.select("ticker", "company_name", "sector")


def enrich_bars(bars: DataFrame, ticker_catalog: DataFrame) -> DataFrame:
    """Add company name and sector; unknown tickers keep nulls, rows never repeat."""
    return enrich_with_dimension(bars, ticker_dimension(ticker_catalog), "ticker", ["company_name", "sector"])


def market_measures(bars: DataFrame) -> list:
    """Daily return and the 7- and 30-row moving averages of close, per ticker."""
    return [
        previous_ratio("close", partition_by=["ticker"]).alias("daily_return"),
        moving_average("close", 7, partition_by=["ticker"]).alias("sma_7"),
        moving_average("close", 30, partition_by=["ticker"]).alias("sma_30"),
    ]


def gold_market_daily(stg_prices: DataFrame, ticker_catalog: DataFrame) -> DataFrame:
    """Enriched closes with daily return and moving averages; drops open/high/low.

    The three windows share one partitioning and ordering, so they plan as a
    single ``Window`` node over one sort.
    """
    enriched = enrich_bars(stg_prices, ticker_catalog)
    return enriched.select(
        "date", "ticker", "company_name", "sector", "close", "volume", *market_measures(enriched)
    ).select(*GOLD_MARKET_COLUMNS)


def fx_change(wide: DataFrame) -> DataFrame:
    """Relative FX change from the previous row of the wide table, policy rate alongside."""
    return wide.select(
        "date",
        POLICY_RATE,
        previous_ratio(EXCHANGE_RATE).alias("usd_brl_change"),
    )


def daily_basket(gold_market: DataFrame) -> DataFrame:
    """Equal-weighted basket return per date."""
    return basket_return(gold_market)


def basket_macro_align(gold_market: DataFrame, wide: DataFrame) -> DataFrame:
    """Basket return joined with the policy rate and FX change on the exact timestamp."""
    basket = daily_basket(gold_market).withColumnRenamed("daily_return", "basket_return")
    return align_on_key(basket, fx_change(wide), "date").select(
        "date", "basket_return", POLICY_RATE, "usd_brl_change"
    )


def complete_basket_pairs(gold_market: DataFrame, wide: DataFrame) -> DataFrame:
    """Aligned dates with both a basket return and an FX change."""
    return complete_pairs(basket_macro_align(gold_market, wide))


def gold_macro_market_correlation(gold_market: DataFrame, wide: DataFrame) -> DataFrame:
    """One row: basket vs policy-rate level, basket vs FX change, and the pair count."""
    return correlation_summary(complete_basket_pairs(gold_market, wide))


# --------------------------------------------------------------- pipeline


class Pipeline:
    """All layers derived lazily from one landing folder.

    Each layer is a cached property, so every consumer within one pipeline
    shares the same DataFrame (and Spark reuses the shared exchanges).
    Nothing is computed until an action or a write.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        start_date: str = DEFAULT_START_DATE,
        seed_csv: str | None = None,
    ):
        """``seed_csv`` names a CSV seed to take the company dimension from, instead of the landing folder."""
        self.spark = spark
        self.seed_csv = seed_csv
        self.landing = Landing(spark, landing_dir)
        self.start_date = start_date

    def materialize_bronze(self, warehouse) -> "Pipeline":
        """Compute both bronze tables once into the checkpoint folder.

        For jobs that read bronze many times (the quality suite checks every
        layer): silver and gold then derive from the checkpointed rows
        instead of re-parsing the landing zone in every branch.
        """
        for name in ("bronze_macro_load", "bronze_prices_load"):
            load = getattr(self, name)
            self.__dict__[name] = BronzeLoad(warehouse.materialize(load.rows), load.rejected)
        return self

    # bronze
    @cached_property
    def bronze_macro_load(self) -> BronzeLoad:
        return load_bronze_macro(self.landing.indicator_payloads, self.landing.indicator_catalog, self.start_date)

    @cached_property
    def bronze_prices_load(self) -> BronzeLoad:
        return load_bronze_prices(self.landing.primary_bars, self.landing.fallback_payloads, self.start_date)

    @property
    def bronze_macro(self) -> DataFrame:
        return self.bronze_macro_load.rows

    @property
    def bronze_prices(self) -> DataFrame:
        return self.bronze_prices_load.rows

    @cached_property
    def ticker_metadata(self) -> DataFrame:
        seed = load_seed_csv(self.spark, self.seed_csv) if self.seed_csv else self.landing.ticker_catalog
        return ticker_dimension(seed)

    # silver
    @cached_property
    def stg_macro_indicators(self) -> DataFrame:
        return stg_macro_indicators(self.bronze_macro)

    @cached_property
    def stg_market_prices(self) -> DataFrame:
        return stg_market_prices(self.bronze_prices)

    # gold
    @cached_property
    def gold_macro_wide(self) -> DataFrame:
        return gold_macro_wide(self.stg_macro_indicators)

    @cached_property
    def gold_market_daily(self) -> DataFrame:
        # Silver rebuilt with ticker clustering so the windows reuse its shuffle.
        return gold_market_daily(stg_market_prices(self.bronze_prices, cluster_by_ticker=True), self.ticker_metadata)

    @cached_property
    def gold_macro_market_correlation(self) -> DataFrame:
        return gold_macro_market_correlation(self.gold_market_daily, self.gold_macro_wide)
