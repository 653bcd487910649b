"""Job entry points: one function per published dataset, each ``(spark, tables_dir)``.

``tables_dir`` is the landing folder holding ``indicator_catalog``,
``indicator_payloads``, ``primary_bars``, ``fallback_payloads``,
``ticker_catalog`` and ``run_results`` as Parquet.  Jobs that publish write
to the session's warehouse (``spark.sql.warehouse.dir``) and return what
they wrote, read back; the others return a lazy DataFrame.  Streaming jobs
keep their tables and checkpoints in a folder of their own under the
session's checkpoint folder.
"""

from __future__ import annotations

import zlib
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import (
    seconds_since_epoch,
    utc_clock_from_offset_text,
    wall_clock_from_offset_text,
)
from tidemark.functions.numbers import lenient_number, two_decimals
from tidemark.functions.strings import has_listed_suffix, listed_symbol
from tidemark.operators import aggregates, audit, events, history, peers, quality, reporting, returns
from tidemark.operators.filters import drop_null_observations as _drop_nulls
from tidemark.operators.filters import history_window
from tidemark.operators.filters import valid_prices
from tidemark.operators.joins import enrich_with_dimension
from tidemark.operators.timeseries import forward_fill as _fill
from tidemark.operators.dedup import keep_one_per_key
from tidemark.operators.timeseries import moving_average, pivot_series, previous_ratio, running_count, running_peak
from tidemark.plans import incremental, models, refresh
from tidemark.plans.bronze import (
    DEFAULT_START_DATE,
    catalogued_fetches,
    load_bronze_prices,
    primary_bronze_rows,
    source_decisions,
)
from tidemark.plans.models import Pipeline
from tidemark.plans.rules import ACCEPTED_SERIES, RULES
from tidemark.plans.silver_views import STG_MACRO_INDICATORS, STG_MARKET_PRICES
from tidemark.plans.storage import Warehouse, is_empty, stream_root
from tidemark.schemas import PRICE_COLUMNS
from tidemark.sources.indicator_feed import indicator_observation_texts, parse_indicator_fetches
from tidemark.sources.fetches import latest_fetch_per_key
from tidemark.sources.landing import Landing
from tidemark.sources.price_feeds import normalize_primary_bars, parse_fallback_fetches
from tidemark import streaming

# Landing time splitting history into an initial load and a later batch in
# the incremental jobs; any instant gives the same final table.
DEFAULT_CUTOFF = "2026-12-01 00:00:00"
# Ticker whose series backs the price chart.
DEFAULT_CHART_TICKER = "XBOVA11.SA"
# Rows in the sliding correlation window.
DEFAULT_ROLLING_WINDOW = 60


def _utc_instant(text: str):
    """A literal instant from ISO text read as UTC (an explicit offset wins)."""
    parsed = datetime.fromisoformat(text.replace("Z", "+00:00"))
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=timezone.utc)
    return F.lit(parsed)


def _pipeline(spark: SparkSession, tables_dir: str, start_date: str = DEFAULT_START_DATE) -> Pipeline:
    return Pipeline(spark, tables_dir, start_date)


# ================================================================ bronze


def macro_payload_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed indicator fetch, judged alone, as ``code, landed_at, date, value``."""
    return parse_indicator_fetches(Landing(spark, tables_dir).indicator_payloads)


def primary_prices_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed primary bar in the bronze layout, wall clock kept."""
    return normalize_primary_bars(Landing(spark, tables_dir).primary_bars)


def fallback_payload_parse(spark: SparkSession, tables_dir: str, start_date: str = DEFAULT_START_DATE) -> DataFrame:
    """Every landed fallback fetch flattened to bars from ``start_date`` on."""
    bars = parse_fallback_fetches(Landing(spark, tables_dir).fallback_payloads, start_date)
    return bars.select("ticker", "landed_at", "date", "open", "high", "low", "close", "volume")


def history_window_filter(spark: SparkSession, tables_dir: str, start_date: str = DEFAULT_START_DATE) -> DataFrame:
    """Normalised primary bars dated on or after ``start_date``."""
    return history_window(primary_prices_normalize(spark, tables_dir), start_date)


def macro_series_stack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed observations of every fetch of every catalogued series, labelled by name."""
    landing = Landing(spark, tables_dir)
    names = landing.indicator_catalog.select("code", "series")
    rows = parse_indicator_fetches(landing.indicator_payloads.join(names, "code", "inner"), keep=["series", "landed_at"])
    return rows.select("series", "landed_at", "date", "value")


def source_failover(spark: SparkSession, tables_dir: str, start_date: str = DEFAULT_START_DATE) -> DataFrame:
    """Per ticker: whether bronze prices come from the primary feed, the fallback, or neither."""
    landing = Landing(spark, tables_dir)
    return source_decisions(landing.primary_bars, landing.fallback_payloads, landing.ticker_catalog, start_date)


def ticker_stack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze price rows of tickers listed in the company dimension."""
    p = _pipeline(spark, tables_dir)
    listed = p.landing.ticker_catalog.select("ticker").distinct()
    return p.bronze_prices.join(listed, "ticker", "left_semi").select(*PRICE_COLUMNS)


def bronze_macro_load(spark: SparkSession, tables_dir: str, start_date: str = DEFAULT_START_DATE) -> DataFrame:
    """Replace bronze macro with the latest fetch of every catalogued series.

    Rejected series are written to ``ops.macro_quarantine``; the table is not
    replaced when no series is accepted.
    """
    p = _pipeline(spark, tables_dir, start_date)
    wh = Warehouse(spark)
    load = p.bronze_macro_load
    wh.write_table(load.rejected, "ops", "macro_quarantine")
    if is_empty(load.accepted):
        raise refresh.EmptyBronzeError("refusing to replace bronze macro: no series accepted")
    return refresh.write_bronze_macro(wh, load.rows)


def bronze_prices_load(spark: SparkSession, tables_dir: str, start_date: str = DEFAULT_START_DATE) -> DataFrame:
    """Replace bronze prices with primary bars plus fallback bars for tickers the primary lacks.

    Skipped fallback tickers are written to ``ops.prices_quarantine``; an
    empty result is refused.
    """
    p = _pipeline(spark, tables_dir, start_date)
    wh = Warehouse(spark)
    wh.write_table(p.bronze_prices_load.rejected, "ops", "prices_quarantine")
    if p.bronze_prices_load.is_empty():
        raise refresh.EmptyBronzeError("refusing to replace bronze prices: no rows")
    return refresh.write_bronze_prices(wh, p.bronze_prices)


def bronze_refresh(spark: SparkSession, tables_dir: str, start_date: str = DEFAULT_START_DATE) -> DataFrame:
    """Refresh both bronze tables after validating both inputs; returns written row counts."""
    return refresh.bronze_refresh(_pipeline(spark, tables_dir, start_date), Warehouse(spark))


def bronze_prices_upsert(
    spark: SparkSession,
    tables_dir: str,
    start_date: str = DEFAULT_START_DATE,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Load primary bars landed up to ``cutoff`` (UTC), then merge the later landings in place."""
    landing = Landing(spark, tables_dir)
    wh = Warehouse(spark)
    bars = landing.primary_bars
    instant = _utc_instant(cutoff)
    table = ("bronze", "primary_prices")
    incremental.merge_primary_bars(wh, bars.where(F.col("landed_at") <= instant), start_date, table, replace=True)
    later = bars.where(F.col("landed_at") > instant)
    incremental.merge_primary_bars(wh, later, start_date, table, batch_id=f"landed-after-{cutoff}")
    return incremental.read_primary_bronze(wh, table)


def bronze_macro_upsert(
    spark: SparkSession,
    tables_dir: str,
    start_date: str = DEFAULT_START_DATE,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Apply fetches landed up to ``cutoff``, then the later ones; rejected fetches never erase a series."""
    landing = Landing(spark, tables_dir)
    wh = Warehouse(spark)
    fetches, catalog = landing.indicator_payloads, landing.indicator_catalog
    instant = _utc_instant(cutoff)
    incremental.merge_indicator_fetches(wh, fetches.where(F.col("landed_at") <= instant), catalog, replace=True)
    incremental.merge_indicator_fetches(wh, fetches.where(F.col("landed_at") > instant), catalog)
    return incremental.read_macro_bronze(wh, start_date)


def ticker_seed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the company dimension as given; tickers on several rows go to ``ops``."""
    return refresh.ticker_seed_load(_pipeline(spark, tables_dir), Warehouse(spark))


def quarantine_report(spark: SparkSession, tables_dir: str, start_date: str = DEFAULT_START_DATE) -> DataFrame:
    """Fetches the bronze loads consulted and rejected, with the reason."""
    p = _pipeline(spark, tables_dir, start_date)
    return p.bronze_macro_load.rejected.unionByName(p.bronze_prices_load.rejected)


def fetch_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per indicator code and fallback ticker: fetches, first/last landing, latest usable."""
    landing = Landing(spark, tables_dir)
    return audit.fetch_inventory(landing.indicator_payloads, landing.fallback_payloads)


def macro_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations revised between each series' two latest usable fetches."""
    landing = Landing(spark, tables_dir)
    return audit.macro_revisions(landing.indicator_payloads, landing.indicator_catalog)


def bar_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary bars landed more than once, with first and final close."""
    bars = normalize_primary_bars(Landing(spark, tables_dir).primary_bars, keep_landed_at=True)
    return audit.bar_revisions(bars)


# ================================================================ silver


def drop_null_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze macro observations with a value."""
    return _drop_nulls(_pipeline(spark, tables_dir).bronze_macro)


def valid_price_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze bars with a positive close, before de-duplication."""
    return valid_prices(_pipeline(spark, tables_dir).bronze_prices)


def dedup_macro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bronze macro row per date and series, nulls not removed first."""
    return models.dedup_macro(_pipeline(spark, tables_dir).bronze_macro)


def dedup_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole bronze bar per date and ticker, invalid closes not removed first."""
    return models.dedup_prices(_pipeline(spark, tables_dir).bronze_prices)


def stg_macro_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver macro, published as the view ``silver.stg_macro_indicators`` over bronze written for it."""
    bronze_macro_load(spark, tables_dir)
    return Warehouse(spark).publish_view("silver", "stg_macro_indicators", STG_MACRO_INDICATORS)


def stg_market_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver prices, published as the view ``silver.stg_market_prices`` over bronze written for it."""
    bronze_prices_load(spark, tables_dir)
    return Warehouse(spark).publish_view("silver", "stg_market_prices", STG_MARKET_PRICES)


# ================================================================== gold


def metadata_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver bars with company name and sector (nulls for unknown tickers)."""
    p = _pipeline(spark, tables_dir)
    enriched = enrich_with_dimension(p.stg_market_prices, p.ticker_metadata, "ticker", ["company_name", "sector"])
    return enriched.select(
        "date", "ticker", "company_name", "sector", "open", "high", "low", "close", "volume"
    )


def daily_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close over the ticker's previous surviving close, minus one."""
    silver = _pipeline(spark, tables_dir).stg_market_prices
    return silver.select("date", "ticker", "close", previous_ratio("close", partition_by=["ticker"]).alias("daily_return"))


def sma_7(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-row moving average of close per ticker."""
    silver = _pipeline(spark, tables_dir).stg_market_prices
    return silver.select("date", "ticker", moving_average("close", 7, partition_by=["ticker"]).alias("sma_7"))


def sma_30(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty-row moving average of close per ticker."""
    silver = _pipeline(spark, tables_dir).stg_market_prices
    return silver.select("date", "ticker", moving_average("close", 30, partition_by=["ticker"]).alias("sma_30"))


def macro_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver macro as one row per date with the three core series, unfilled."""
    return models.macro_pivot(_pipeline(spark, tables_dir).stg_macro_indicators)


def running_observation_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative count of inflation readings per macro date (the fill group)."""
    pivoted = models.macro_pivot(_pipeline(spark, tables_dir).stg_macro_indicators)
    return pivoted.select("date", "ipca_monthly", running_count("ipca_monthly").alias("ipca_fill_group"))


def forward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last inflation reading carried forward over later macro dates."""
    pivoted = models.macro_pivot(_pipeline(spark, tables_dir).stg_macro_indicators)
    return pivoted.select("date", "ipca_monthly", _fill("ipca_monthly").alias("ipca_monthly_last_known"))


def gold_macro_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the wide macro table."""
    p = _pipeline(spark, tables_dir)
    return refresh.build_gold_macro_wide(Warehouse(spark), p.stg_macro_indicators)


def gold_market_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the enriched daily market table."""
    p = _pipeline(spark, tables_dir)
    wh = Warehouse(spark)
    return wh.write_table(p.gold_market_daily, "gold", "gold_market_daily", sort_within=["ticker", "date"])


def gold_macro_market_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the one-row basket-versus-macro correlation table."""
    p = _pipeline(spark, tables_dir)
    return Warehouse(spark).write_table(p.gold_macro_market_correlation, "gold", "gold_macro_market_correlation")


def fx_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exchange-rate change from the previous wide row, policy rate alongside."""
    return models.fx_change(_pipeline(spark, tables_dir).gold_macro_wide)


def basket_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-weighted mean daily return per date."""
    return models.daily_basket(_pipeline(spark, tables_dir).gold_market_daily)


def basket_macro_align(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basket return with policy rate and FX change on the exact same timestamp."""
    p = _pipeline(spark, tables_dir)
    return models.basket_macro_align(p.gold_market_daily, p.gold_macro_wide)


def complete_pairs_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned dates with both a basket return and an FX change."""
    p = _pipeline(spark, tables_dir)
    return models.complete_basket_pairs(p.gold_market_daily, p.gold_macro_wide)


def ordered_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold market table in its published order, by ticker then date."""
    return _pipeline(spark, tables_dir).gold_market_daily.orderBy("ticker", "date")


# ======================================================= further analytics


def macro_wide_all_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per macro date, one column per catalogued series.

    Daily series are reported as observed; monthly series are carried
    forward from their last reading (``<series>_last_known``), as inflation
    is in the core wide table.  Column names come from the catalog, a small
    dimension read once on the driver.
    """
    p = _pipeline(spark, tables_dir)
    catalog = p.landing.indicator_catalog.select("series", "frequency").where(F.col("series").isNotNull())
    entries = catalog.dropDuplicates(["series"]).orderBy("series").collect()
    names = [r["series"] for r in entries]
    monthly = {r["series"] for r in entries if r["frequency"] == "monthly"}
    pivoted = pivot_series(p.stg_macro_indicators, names)
    quoted = {s: "`" + s.replace("`", "``") + "`" for s in names}
    cols = [_fill(quoted[s]).alias(f"{s}_last_known") if s in monthly else F.col(quoted[s]) for s in names]
    return pivoted.select("date", *cols)


def series_relative_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every macro series' change from its own previous observation."""
    silver = _pipeline(spark, tables_dir).stg_macro_indicators
    change = previous_ratio("value", partition_by=["series"]).alias("change")
    return silver.select("series", "date", "value", change)


def sector_basket_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-weighted mean daily return per sector and date."""
    daily = _pipeline(spark, tables_dir).gold_market_daily
    out = aggregates.group_basket_return(daily, ["date", "sector"])
    return out.select("date", "sector", "daily_return", "n_tickers", "n_returns")


def ticker_macro_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, correlation of daily return with the FX change on shared dates."""
    p = _pipeline(spark, tables_dir)
    fx = models.fx_change(p.gold_macro_wide).select("date", "usd_brl_change")
    paired = p.gold_market_daily.select("ticker", "date", "daily_return").join(fx, "date", "left")
    return aggregates.keyed_correlation(paired, "ticker", "daily_return", "usd_brl_change", "n_pairs", "corr_usd_brl")


def rolling_basket_fx_correlation(
    spark: SparkSession, tables_dir: str, window: int = DEFAULT_ROLLING_WINDOW
) -> DataFrame:
    """Correlation of basket return and FX change over the latest ``window`` complete pairs."""
    p = _pipeline(spark, tables_dir)
    return aggregates.rolling_correlation(models.complete_basket_pairs(p.gold_market_daily, p.gold_macro_wide), window)


def ticker_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and date: the running peak close and the drawdown from it (close / peak - 1)."""
    daily = _pipeline(spark, tables_dir).gold_market_daily
    peak = running_peak("close", partition_by=["ticker"])
    return daily.select("date", "ticker", "close", peak.alias("peak_close")).select(
        "date", "ticker", "close", "peak_close", (F.col("close") / F.col("peak_close") - 1).alias("drawdown")
    )


def feed_agreement(spark: SparkSession, tables_dir: str, start_date: str = DEFAULT_START_DATE) -> DataFrame:
    """Primary and fallback closes of the same ticker and calendar day, with their relative difference.

    The fallback side is each ticker's latest fallback fetch, whether or not
    the primary feed covers the ticker, so the two feeds can be compared
    where both exist.  Days are the primary wall-clock day and the fallback
    UTC day; each side keeps one valid bar per ticker and day.
    """
    landing = Landing(spark, tables_dir)
    primary = _valid_primary_bars(landing, start_date)
    fallback = parse_fallback_fetches(latest_fetch_per_key(landing.fallback_payloads, ["ticker"]), start_date)
    fallback = models.stg_market_prices(fallback.select(*PRICE_COLUMNS))
    p = primary.select("ticker", F.to_date("date").alias("day"), F.col("close").alias("primary_close"))
    f = fallback.select("ticker", F.to_date("date").alias("day"), F.col("close").alias("fallback_close"))
    p = keep_one_per_key(p, ["ticker", "day"], ["primary_close"])
    f = keep_one_per_key(f, ["ticker", "day"], ["fallback_close"])
    joined = p.join(f, ["ticker", "day"], "inner")
    return joined.select(
        "ticker", "day", "primary_close", "fallback_close",
        (F.col("fallback_close") / F.col("primary_close") - 1).alias("relative_difference"),
    )


def _valid_primary_bars(landing: Landing, start_date: str) -> DataFrame:
    """Valid primary bars (final landing, positive close), one per ticker and timestamp."""
    return models.stg_market_prices(primary_bronze_rows(landing.primary_bars, start_date))


def approx_return_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, approximate 5th, 50th and 95th percentile of daily return."""
    daily = _pipeline(spark, tables_dir).gold_market_daily
    return aggregates.approx_quantiles(daily, "ticker", "daily_return", [0.05, 0.5, 0.95], ["p05", "p50", "p95"])


def approx_tickers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct tickers with a bronze bar per date."""
    bronze = _pipeline(spark, tables_dir).bronze_prices
    return aggregates.approx_distinct_per_key(bronze, "date", "ticker", "n_tickers_approx")


# ================================================================ quality


def _checked_relations(p: Pipeline) -> dict[str, DataFrame]:
    return {
        "macro_indicators": p.bronze_macro,
        "market_prices": p.bronze_prices,
        "stg_macro_indicators": p.stg_macro_indicators,
        "stg_market_prices": p.stg_market_prices,
        "gold_macro_wide": p.gold_macro_wide,
        "gold_market_daily": p.gold_market_daily,
    }


def quality_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and failure count of the 21 declared rules over bronze, silver and gold.

    Bronze is written once to the checkpoint folder and every rule reads that,
    so the landing tables are scanned no more often than by a bronze load.
    """
    pipeline = _pipeline(spark, tables_dir).materialize_bronze(Warehouse(spark))
    return quality.evaluate_rules(_checked_relations(pipeline), RULES)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count of every bronze price column."""
    return quality.null_counts(_pipeline(spark, tables_dir).bronze_prices, PRICE_COLUMNS)


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers found on more than one company-dimension row."""
    return quality.repeated_values(Landing(spark, tables_dir).ticker_catalog, "ticker")


def check_unique_combination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(date, ticker)`` combinations on more than one bronze price row."""
    return quality.duplicate_keys(_pipeline(spark, tables_dir).bronze_prices, ["date", "ticker"])


def check_accepted_values(spark: SparkSession, tables_dir: str, values: tuple[str, ...] = ACCEPTED_SERIES) -> DataFrame:
    """Bronze macro series names outside the accepted list."""
    return quality.values_outside(_pipeline(spark, tables_dir).bronze_macro, "series", values)


def check_between(
    spark: SparkSession,
    tables_dir: str,
    min_value: float | None = 0.0,
    max_value: float | None = None,
    strictly: bool = True,
) -> DataFrame:
    """Bronze closes outside the bounds (default: not strictly above zero)."""
    return quality.bounds_summary(_pipeline(spark, tables_dir).bronze_prices, "close", min_value, max_value, strictly)


# ============================================================ runs/report


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per build-and-test run: passed/total tests and succeeded/total models."""
    return reporting.run_summary(Landing(spark, tables_dir).run_results)


def run_health(spark: SparkSession, tables_dir: str, run_time: str | None = None) -> DataFrame:
    """Status row of the latest run, written as a JSON record to ``ops``."""
    p = _pipeline(spark, tables_dir)
    instant = F.current_timestamp() if run_time is None else _utc_instant(run_time)
    health = reporting.run_health(p.landing.run_results, p.gold_market_daily, p.gold_macro_wide, instant)
    wh = Warehouse(spark)
    path = f"{wh.root}/ops/run_health_json"
    health.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema(health.schema).json(path)


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in both bronze tables and the two multi-row gold tables."""
    p = _pipeline(spark, tables_dir)
    return reporting.row_counts(
        {
            "macro_indicators": p.bronze_macro,
            "market_prices": p.bronze_prices,
            "gold_macro_wide": p.gold_macro_wide,
            "gold_market_daily": p.gold_market_daily,
        }
    )


def ticker_price_series(spark: SparkSession, tables_dir: str, ticker: str = DEFAULT_CHART_TICKER) -> DataFrame:
    """One ticker's closes and moving averages in date order."""
    return reporting.ticker_price_series(_pipeline(spark, tables_dir).gold_market_daily, ticker)


def macro_series_select(spark: SparkSession, tables_dir: str, column: str = "selic_daily") -> DataFrame:
    """Date and one wide macro column in date order, nulls kept."""
    return reporting.macro_series_select(_pipeline(spark, tables_dir).gold_macro_wide, column)


def latest_date_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold market rows at the table-wide latest date."""
    return reporting.latest_date_snapshot(_pipeline(spark, tables_dir).gold_market_daily)


def latest_returns_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-date returns, best to worst, with percent and gain/loss class."""
    return reporting.latest_returns_ranked(_pipeline(spark, tables_dir).gold_market_daily)


def correlation_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The correlation row as three labelled, formatted figures."""
    return reporting.correlation_tiles(_pipeline(spark, tables_dir).gold_macro_market_correlation)


def series_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per macro series in bronze: first date, last date, observations."""
    return aggregates.coverage(_pipeline(spark, tables_dir).bronze_macro, "series", count_alias="n_obs")


def ticker_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker in bronze: first date, last date, bars."""
    return aggregates.coverage(_pipeline(spark, tables_dir).bronze_prices, "ticker", count_alias="n_bars")


def layer_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish silver views and gold tables; report each relation's row count."""
    return refresh.layer_publish(_pipeline(spark, tables_dir), Warehouse(spark))


def layer_table_scan(
    spark: SparkSession, tables_dir: str, layer: str = "gold", name: str = "gold_market_daily"
) -> DataFrame:
    """Publish the layers, then read one relation back from the catalog by layer and name."""
    wh = Warehouse(spark)
    refresh.layer_publish(_pipeline(spark, tables_dir), wh).collect()
    return spark.table(f"`{layer}`.`{name}`").drop("year")


def full_refresh(
    spark: SparkSession, tables_dir: str, on_failure: str = "stop", seed_csv: str | None = None
) -> DataFrame:
    """Rebuild every layer in order with checks between layers."""
    return refresh.full_refresh(Pipeline(spark, tables_dir, seed_csv=seed_csv), Warehouse(spark), on_failure)


def build_run_results(
    spark: SparkSession, tables_dir: str, on_failure: str = "continue", seed_csv: str | None = None
) -> DataFrame:
    """Rebuild every layer and return the outcome of each seed, model and test.

    ``seed_csv`` names the company dimension as a CSV seed with a header row.
    The rows stay in ``ops.node_results``, which run summaries can read.
    """
    return refresh.build_run_results(Pipeline(spark, tables_dir, seed_csv=seed_csv), Warehouse(spark), on_failure)


# ================================================================ history


def gold_restatements(spark: SparkSession, tables_dir: str, cutoff: str = "2024-07-01 00:00:00") -> DataFrame:
    """Published closes and returns that data landed after ``cutoff`` added, removed or changed."""
    p = _pipeline(spark, tables_dir)
    known = F.col("landed_at") <= _utc_instant(cutoff)
    landing = p.landing
    earlier = load_bronze_prices(landing.primary_bars.where(known), landing.fallback_payloads.where(known)).rows
    before = models.gold_market_daily(models.stg_market_prices(earlier, cluster_by_ticker=True), p.ticker_metadata)
    return history.restatements(before, p.gold_market_daily)


def _macro_vintages(spark: SparkSession, tables_dir: str, start_date: str) -> DataFrame:
    """Every value of each macro observation and when it was known.

    The parsed fetches are written to the checkpoint folder first, so the long
    payloads are parsed once.
    """
    landing = Landing(spark, tables_dir)
    fetches = catalogued_fetches(landing.indicator_payloads, landing.indicator_catalog)
    fetches = fetches.withColumn("fetch", F.xxhash64("payload"))
    parsed = parse_indicator_fetches(fetches, keep=["series", "landed_at", "fetch"])
    # The start date bounds the dates shown, not which fetches count.
    return history_window(history.value_vintages(Warehouse(spark).materialize(parsed)), start_date)


def _macro_known_now(spark: SparkSession, tables_dir: str, start_date: str = DEFAULT_START_DATE) -> DataFrame:
    """The present value of each macro observation, from the last accepted fetch of its series."""
    return _macro_vintages(spark, tables_dir, start_date).where("known_to IS NULL")


def macro_vintage_history(spark: SparkSession, tables_dir: str, start_date: str = DEFAULT_START_DATE) -> DataFrame:
    """Every value of each macro observation and when it was known, written to ``gold``."""
    vintages = _macro_vintages(spark, tables_dir, start_date)
    return Warehouse(spark).write_table(
        vintages.select("series", "date", "value", "known_from", "known_to"), "gold", "macro_vintage_history"
    )


def price_history_repair(spark: SparkSession, tables_dir: str, start_date: str = DEFAULT_START_DATE) -> DataFrame:
    """Primary prices from every landing and ticker spelling, written to ``gold``; bronze and silver stay as they are."""
    p = _pipeline(spark, tables_dir, start_date)
    landed = history_window(normalize_primary_bars(p.landing.primary_bars, keep_landed_at=True), start_date)
    return Warehouse(spark).write_table(history.repaired_prices(landed, p.stg_market_prices), "gold", "price_history_repair")


def missing_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trading days missing inside each listed ticker's history, and whether landed data has them."""
    p = _pipeline(spark, tables_dir)
    bronze = Warehouse(spark).materialize(p.bronze_prices)
    latest = latest_fetch_per_key(p.landing.fallback_payloads, ["ticker"])
    fallback = parse_fallback_fetches(latest, p.start_date, keep=["ticker"])
    return history.missing_bars(models.stg_market_prices(bronze), bronze, fallback, p.ticker_metadata)


def build_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Since when each node of the builds has been failing, for how many runs, and when it recovered."""
    return history.build_incidents(Landing(spark, tables_dir).run_results)


def monthly_real_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticker's monthly return, in excess of the policy rate and after inflation."""
    p = _pipeline(spark, tables_dir)
    return returns.monthly_real_returns(p.gold_market_daily, p.stg_macro_indicators)


def sma_crossover_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades of a rule that holds a ticker while its 7-row average is above the 30-row one."""
    return returns.crossover_trades(_pipeline(spark, tables_dir).gold_market_daily)


def momentum_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether past winners keep winning: next month's returns by decile of the past year's."""
    return returns.momentum_deciles(_pipeline(spark, tables_dir).gold_market_daily)


def growth_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What one unit of money became in shares, at the policy rate and in dollars, next to inflation."""
    return returns.growth_comparison(_pipeline(spark, tables_dir).gold_market_daily, _macro_known_now(spark, tables_dir))


def rate_change_reaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each sector's shares moved in the weeks before and after every change of the policy rate."""
    p = _pipeline(spark, tables_dir)
    return events.rate_change_reaction(p.gold_market_daily, _macro_known_now(spark, tables_dir), p.ticker_metadata)


def suspect_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published closes that jump far beyond their ticker's usual moves."""
    return events.suspect_prices(_pipeline(spark, tables_dir).gold_market_daily)


def closest_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every ticker, the ten others whose daily returns correlate most with its own."""
    return peers.closest_peers(_pipeline(spark, tables_dir).gold_market_daily, Warehouse(spark).materialize)


def report_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write every report dataset from freshly published gold tables."""
    return refresh.report_build(_pipeline(spark, tables_dir), Warehouse(spark))


# ================================================================ scalars


def scalar_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date conversions applied to every distinct primary-feed date text."""
    texts = Landing(spark, tables_dir).primary_bars.select(F.col("Date").alias("date_text")).distinct()
    wall = wall_clock_from_offset_text(F.col("date_text"))
    utc = utc_clock_from_offset_text(F.col("date_text"))
    return texts.select(
        "date_text",
        wall.alias("wall_clock"),
        utc.alias("utc_clock"),
        F.date_format(wall, "dd/MM/yyyy").alias("day_first"),
        F.date_format(wall, "yyyy-MM-dd").alias("iso_day"),
        seconds_since_epoch(utc).alias("epoch_seconds"),
    )


def scalar_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ticker-to-symbol rule on every distinct ticker text of both price feeds."""
    landing = Landing(spark, tables_dir)
    tickers = landing.primary_bars.select("ticker").unionByName(landing.fallback_payloads.select("ticker")).distinct()
    t = F.col("ticker")
    return tickers.select("ticker", listed_symbol(t).alias("symbol"), has_listed_suffix(t).alias("is_listed_suffix"))


def scalar_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient number reading and two-decimal formatting of every distinct value text."""
    texts = indicator_observation_texts(Landing(spark, tables_dir).indicator_payloads).distinct()
    value = lenient_number(F.col("valor"))
    return texts.select("valor", value.alias("value"), two_decimals(value).alias("formatted"))


# ============================================================== streaming


def _stream_space(spark: SparkSession, purpose: str, tables_dir: str, start_date: str = "") -> tuple[Warehouse, str]:
    """The tables and progress of a stream: one lasting place for each job, landing folder and start date.

    A job that is called again goes on where it stopped.  A stream never reads
    a file name twice, so a feed that is one file starts over once the file has
    been replaced.
    """
    feed = "indicator_payloads" if "macro" in purpose else "primary_bars"
    version = Landing(spark, tables_dir).file_version(feed)
    place = zlib.crc32(f"{tables_dir.rstrip('/')}|{start_date}|{version}|{streaming.LAYOUT}".encode())
    root = f"{stream_root(spark)}/{purpose}-{place:08x}"
    return Warehouse(spark, root), f"{root}/_checkpoint"


def stream_primary_bars_bronze(spark: SparkSession, tables_dir: str, start_date: str = DEFAULT_START_DATE) -> DataFrame:
    """Drain the primary-bar stream into bronze and return the maintained table."""
    wh, ckpt = _stream_space(spark, "stream-primary-bronze", tables_dir, start_date)
    return streaming.run_primary_bars_bronze(Landing(spark, tables_dir), wh, ckpt, start_date)


def stream_indicator_payloads_bronze(
    spark: SparkSession, tables_dir: str, start_date: str = DEFAULT_START_DATE
) -> DataFrame:
    """Drain the indicator-fetch stream into bronze macro and return it."""
    wh, ckpt = _stream_space(spark, "stream-macro-bronze", tables_dir, start_date)
    return streaming.run_indicator_payloads_bronze(Landing(spark, tables_dir), wh, ckpt, start_date)


def stream_gold_market_daily(spark: SparkSession, tables_dir: str, start_date: str = DEFAULT_START_DATE) -> DataFrame:
    """Drain the primary-bar stream into gold market rows and return them."""
    wh, ckpt = _stream_space(spark, "stream-gold-market", tables_dir, start_date)
    return streaming.run_gold_market_daily(Landing(spark, tables_dir), wh, ckpt, start_date)


def stream_latest_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the primary-bar stream into the per-ticker latest bar and return it."""
    wh, ckpt = _stream_space(spark, "stream-latest-close", tables_dir)
    return streaming.run_latest_close(Landing(spark, tables_dir), wh, ckpt)


def stream_invalid_close_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the primary-bar stream into per-ticker invalid-close counts and return them."""
    wh, ckpt = _stream_space(spark, "stream-invalid-close", tables_dir)
    return streaming.run_invalid_close_counts(Landing(spark, tables_dir), wh, ckpt)


def stream_intraday_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the primary-bar stream into hourly candles of the day's price snapshots and return them."""
    wh, ckpt = _stream_space(spark, "stream-candles", tables_dir)
    return streaming.run_intraday_candles(Landing(spark, tables_dir), wh, ckpt)
