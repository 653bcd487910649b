"""SQL definitions of the published silver views over the bronze tables.

Catalog views need SQL text.  These are the same transformations as
:func:`tidemark.plans.models.stg_macro_indicators` and
:func:`tidemark.plans.models.stg_market_prices`, with the same survivor order,
so the view and the DataFrame model return identical rows.
"""

STG_MACRO_INDICATORS = """
SELECT date, series, value FROM (
  SELECT date, series, value,
         row_number() OVER (PARTITION BY date, series ORDER BY value ASC NULLS LAST) AS rn
  FROM `bronze`.`macro_indicators`
  WHERE value IS NOT NULL
) WHERE rn = 1
"""

STG_MARKET_PRICES = """
SELECT date, ticker, open, high, low, close, volume FROM (
  SELECT date, ticker, open, high, low, close, volume,
         row_number() OVER (
           PARTITION BY ticker, date
           ORDER BY close ASC NULLS LAST, volume ASC NULLS LAST, open ASC NULLS LAST,
                    high ASC NULLS LAST, low ASC NULLS LAST) AS rn
  FROM `bronze`.`market_prices`
  WHERE close > 0
) WHERE rn = 1
"""
