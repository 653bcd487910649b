"""Declared schemas of the landed feeds and of the published tables.

Inputs are always read with a declared schema, never inferred, so a feed
that drifts fails loudly instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

# ---------------------------------------------------------------- landed feeds

INDICATOR_CATALOG = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("code", T.LongType()),
        T.StructField("frequency", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

INDICATOR_PAYLOADS = T.StructType(
    [
        T.StructField("code", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

PRIMARY_BARS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("Date", T.StringType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Volume", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

FALLBACK_PAYLOADS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

TICKER_CATALOG = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("sector", T.StringType()),
    ]
)

RUN_RESULTS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("unique_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("execution_time", T.DoubleType()),
        T.StructField("completed_at", T.TimestampType()),
        T.StructField("failures", T.LongType()),
        T.StructField("message", T.StringType()),
    ]
)

LANDED = {
    "indicator_catalog": INDICATOR_CATALOG,
    "indicator_payloads": INDICATOR_PAYLOADS,
    "primary_bars": PRIMARY_BARS,
    "fallback_payloads": FALLBACK_PAYLOADS,
    "ticker_catalog": TICKER_CATALOG,
    "run_results": RUN_RESULTS,
}

# ------------------------------------------------------------ payload shapes

# Indicator fetch: a JSON array of {"data": "dd/mm/yyyy", "valor": "<text>"}.
INDICATOR_OBSERVATIONS = "array<struct<data: string, valor: string>>"

# Fallback fetch: only the fields the loads use.  Numbers are read as double
# and narrowed afterwards, so one oddly typed value cannot void a payload.
FALLBACK_DOCUMENT = (
    "struct<results: array<struct<historicalDataPrice: array<struct<"
    "date: double, open: double, high: double, low: double, close: double, volume: double"
    ">>>>>"
)

# ------------------------------------------------------------ published tables

MACRO_COLUMNS = ["date", "series", "value"]
PRICE_COLUMNS = ["date", "ticker", "open", "high", "low", "close", "volume"]
GOLD_MARKET_COLUMNS = [
    "date",
    "ticker",
    "company_name",
    "sector",
    "close",
    "volume",
    "daily_return",
    "sma_7",
    "sma_30",
]
GOLD_MACRO_COLUMNS = ["date", "selic_daily", "usd_brl", "ipca_monthly_last_known"]
CORRELATION_COLUMNS = ["corr_basket_selic", "corr_basket_usd_brl", "n_observations"]

# The three core series of the wide macro table, in column order.
CORE_SERIES = ["selic_daily", "usd_brl", "ipca_monthly"]
# Policy rate, exchange rate and inflation series names.
POLICY_RATE, EXCHANGE_RATE, INFLATION = "selic_daily", "usd_brl", "ipca_monthly"
