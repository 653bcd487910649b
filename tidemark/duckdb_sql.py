"""DuckDB statements of what the jobs return, used to test the Spark plans.

Each constant reads the landed tables registered as DuckDB views under
their own names (``primary_bars``, ``indicator_payloads`` ...) and states
one job's result independently of Spark, with the default start date
2019-01-01.  Where a result leaves a survivor open (ties, duplicate
dimension rows), the statements pick the same one the jobs pick, so whole
results compare equal.  ``BY_JOB`` maps job names to statements.
"""

from __future__ import annotations

# ------------------------------------------------------------------ shared CTEs

_OBS_TYPE = """'[{"data":"VARCHAR","valor":"VARCHAR"}]'"""
_BARS_TYPE = (
    """'[{"date":"DOUBLE","open":"DOUBLE","high":"DOUBLE","low":"DOUBLE","close":"DOUBLE","volume":"DOUBLE"}]'"""
)
_NUMBER = r"""CASE WHEN regexp_matches(valor, '^-?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(valor AS DOUBLE) END"""
_DAY = r"""CASE WHEN regexp_matches(data, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN try_strptime(data, '%d/%m/%Y') END"""

# Every indicator fetch judged: obs (parsed array) and reason (NULL = accepted).
JUDGED_INDICATOR_FETCHES = f"""
judged_fetches AS (
  SELECT code, landed_at, payload, obs,
    CASE WHEN payload IS NULL THEN 'null'
         WHEN NOT regexp_matches(payload, '^\\s*\\[') OR obs IS NULL THEN 'malformed'
         WHEN len(obs) = 0 THEN 'empty'
         WHEN list_bool_or(list_transform(obs, lambda e: e IS NULL OR e.data IS NULL
              OR NOT regexp_matches(e.data, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$')
              OR try_strptime(e.data, '%d/%m/%Y') IS NULL)) THEN 'bad_date'
    END AS reason
  FROM (SELECT code, landed_at, payload, try(from_json(payload, {_OBS_TYPE})) AS obs FROM indicator_payloads)
)"""

PARSED_INDICATOR_FETCHES = f"""
{JUDGED_INDICATOR_FETCHES},
parsed_fetches AS (
  SELECT code, landed_at, {_DAY.replace('data', 'o.data')} AS date,
         {_NUMBER.replace('valor', 'o.valor')} AS value
  FROM (SELECT code, landed_at, unnest(obs) AS o FROM judged_fetches WHERE reason IS NULL)
)"""

BRONZE_MACRO = f"""
{JUDGED_INDICATOR_FETCHES},
latest_fetch AS (
  SELECT * FROM (
    SELECT j.*, row_number() OVER (PARTITION BY code ORDER BY landed_at DESC, payload DESC NULLS LAST) AS rn
    FROM judged_fetches j WHERE code IN (SELECT code FROM indicator_catalog)
  ) WHERE rn = 1
),
bronze_macro AS (
  SELECT {_DAY.replace('data', 'o.data')} AS date, series, {_NUMBER.replace('valor', 'o.valor')} AS value
  FROM (SELECT c.series, unnest(l.obs) AS o FROM latest_fetch l JOIN indicator_catalog c USING (code)
        WHERE l.reason IS NULL)
  WHERE {_DAY.replace('data', 'o.data')} >= TIMESTAMP '2019-01-01'
)"""

PRIMARY_NORMALIZED = """
primary_norm AS (
  SELECT TRY_CAST(substr("Date", 1, 19) AS TIMESTAMP) AS date, ticker,
    CASE WHEN isnan("Open") THEN NULL ELSE "Open" END AS open,
    CASE WHEN isnan("High") THEN NULL ELSE "High" END AS high,
    CASE WHEN isnan("Low") THEN NULL ELSE "Low" END AS low,
    CASE WHEN isnan("Close") THEN NULL ELSE "Close" END AS close,
    "Volume" AS volume, landed_at
  FROM primary_bars
)"""

BRONZE_PRICES = f"""
{PRIMARY_NORMALIZED},
primary_dated AS (SELECT * FROM primary_norm WHERE date >= TIMESTAMP '2019-01-01'),
primary_kept AS (
  SELECT date, ticker, open, high, low, close, volume FROM (
    SELECT *, max(landed_at) OVER (PARTITION BY ticker, date) AS m FROM primary_dated
  ) WHERE landed_at = m
),
fallback_latest AS (
  SELECT * FROM (
    SELECT f.*, row_number() OVER (PARTITION BY ticker ORDER BY landed_at DESC, payload DESC NULLS LAST) AS rn
    FROM fallback_payloads f WHERE ticker NOT IN (SELECT ticker FROM primary_dated)
  ) WHERE rn = 1
),
fallback_rows AS (
  SELECT make_timestamp(CAST(b.date AS BIGINT) * 1000000) AS date, ticker,
    CASE WHEN isnan(b.open) THEN NULL ELSE b.open END AS open,
    CASE WHEN isnan(b.high) THEN NULL ELSE b.high END AS high,
    CASE WHEN isnan(b.low) THEN NULL ELSE b.low END AS low,
    CASE WHEN isnan(b.close) THEN NULL ELSE b.close END AS close,
    CAST(CASE WHEN isnan(b.volume) THEN NULL ELSE b.volume END AS BIGINT) AS volume
  FROM (SELECT ticker, unnest(try(from_json(try(json_extract(payload, '$.results[0].historicalDataPrice')),
                                            {_BARS_TYPE}))) AS b
        FROM fallback_latest)
),
bronze_prices AS (
  SELECT * FROM primary_kept
  UNION ALL
  SELECT * FROM fallback_rows WHERE date >= TIMESTAMP '2019-01-01'
)"""

SILVER_MACRO = f"""
{BRONZE_MACRO},
stg_macro AS (
  SELECT date, series, value FROM (
    SELECT *, row_number() OVER (PARTITION BY date, series ORDER BY value ASC NULLS LAST) AS rn
    FROM bronze_macro WHERE value IS NOT NULL
  ) WHERE rn = 1
)"""

SILVER_PRICES = f"""
{BRONZE_PRICES},
stg_prices AS (
  SELECT date, ticker, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date
      ORDER BY close ASC NULLS LAST, volume ASC NULLS LAST, open ASC NULLS LAST,
               high ASC NULLS LAST, low ASC NULLS LAST) AS rn
    FROM bronze_prices WHERE close > 0
  ) WHERE rn = 1
)"""

MACRO_PIVOT = """
macro_pivot AS (
  SELECT date,
    max(CASE WHEN series = 'selic_daily' THEN value END) AS selic_daily,
    max(CASE WHEN series = 'usd_brl' THEN value END) AS usd_brl,
    max(CASE WHEN series = 'ipca_monthly' THEN value END) AS ipca_monthly
  FROM stg_macro GROUP BY date
)"""

GOLD_MACRO = f"""
{SILVER_MACRO},
{MACRO_PIVOT},
gold_wide AS (
  SELECT date, selic_daily, usd_brl,
    last_value(ipca_monthly IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      AS ipca_monthly_last_known
  FROM macro_pivot
),
fx AS (
  SELECT date, selic_daily,
    CASE WHEN lag(usd_brl) OVER (ORDER BY date) <> 0
         THEN usd_brl / lag(usd_brl) OVER (ORDER BY date) - 1 END AS usd_brl_change
  FROM gold_wide
)"""

DIMENSION = """
dim AS (
  SELECT ticker, company_name, sector FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY company_name ASC NULLS FIRST,
                                 sector ASC NULLS FIRST) AS rn
    FROM ticker_catalog
  ) WHERE rn = 1
)"""

GOLD_MARKET = f"""
{SILVER_PRICES},
{DIMENSION},
gold_market AS (
  SELECT s.date, s.ticker, d.company_name, d.sector, s.close, s.volume,
    s.close / lag(s.close) OVER w - 1 AS daily_return,
    avg(s.close) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS sma_7,
    avg(s.close) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS sma_30
  FROM stg_prices s LEFT JOIN dim d USING (ticker)
  WINDOW w AS (PARTITION BY s.ticker ORDER BY s.date)
)"""

ALL_GOLD = f"""
{GOLD_MARKET},
{GOLD_MACRO}"""


def _pearson(y: str, x: str) -> str:
    xs = f"CASE WHEN {x} IS NOT NULL AND {y} IS NOT NULL THEN {x} END"
    ys = f"CASE WHEN {x} IS NOT NULL AND {y} IS NOT NULL THEN {y} END"
    return (
        f"CASE WHEN count({xs}) >= 2 AND min({xs}) < max({xs}) AND min({ys}) < max({ys}) "
        f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END"
    )


PAIRS = """
basket AS (SELECT date, avg(daily_return) AS basket_return FROM gold_market GROUP BY date),
aligned AS (SELECT b.date, b.basket_return, f.selic_daily, f.usd_brl_change FROM basket b JOIN fx f USING (date)),
pairs AS (SELECT * FROM aligned WHERE basket_return IS NOT NULL AND usd_brl_change IS NOT NULL)"""

# ------------------------------------------------------------------ statements

GOLD_MARKET_DAILY = f"WITH {GOLD_MARKET} SELECT * FROM gold_market"
GOLD_MACRO_WIDE = f"WITH {GOLD_MACRO} SELECT * FROM gold_wide"
GOLD_MACRO_MARKET_CORRELATION = f"""WITH {ALL_GOLD}, {PAIRS}
SELECT {_pearson('basket_return', 'selic_daily')} AS corr_basket_selic,
       {_pearson('basket_return', 'usd_brl_change')} AS corr_basket_usd_brl,
       count(*) AS n_observations
FROM pairs"""

BY_JOB: dict[str, str] = {
    # bronze
    "macro_payload_parse": f"WITH {PARSED_INDICATOR_FETCHES} SELECT * FROM parsed_fetches",
    "primary_prices_normalize": f"WITH {PRIMARY_NORMALIZED} SELECT date, ticker, open, high, low, close, volume FROM primary_norm",
    "history_window_filter": f"WITH {PRIMARY_NORMALIZED} SELECT date, ticker, open, high, low, close, volume "
    "FROM primary_norm WHERE date >= TIMESTAMP '2019-01-01'",
    "macro_series_stack": f"WITH {PARSED_INDICATOR_FETCHES} SELECT c.series, p.landed_at, p.date, p.value "
    "FROM parsed_fetches p JOIN indicator_catalog c USING (code)",
    "bronze_macro_load": f"WITH {BRONZE_MACRO} SELECT * FROM bronze_macro",
    "bronze_prices_load": f"WITH {BRONZE_PRICES} SELECT * FROM bronze_prices",
    "ticker_stack": f"WITH {BRONZE_PRICES} SELECT * FROM bronze_prices WHERE ticker IN (SELECT ticker FROM ticker_catalog)",
    "ticker_seed_load": "SELECT ticker, company_name, sector FROM ticker_catalog",
    "bronze_refresh": f"WITH {BRONZE_MACRO}, {BRONZE_PRICES.lstrip()} "
    "SELECT 'macro_indicators' AS table_name, (SELECT count(*) FROM bronze_macro) AS row_count "
    "UNION ALL SELECT 'market_prices', (SELECT count(*) FROM bronze_prices)",
    # silver
    "drop_null_observations": f"WITH {BRONZE_MACRO} SELECT * FROM bronze_macro WHERE value IS NOT NULL",
    "valid_price_filter": f"WITH {BRONZE_PRICES} SELECT * FROM bronze_prices WHERE close > 0",
    "stg_macro_indicators": f"WITH {SILVER_MACRO} SELECT * FROM stg_macro",
    "stg_market_prices": f"WITH {SILVER_PRICES} SELECT * FROM stg_prices",
    "dedup_macro": f"""WITH {BRONZE_MACRO} SELECT date, series, value FROM (
      SELECT *, row_number() OVER (PARTITION BY date, series ORDER BY value ASC NULLS LAST) AS rn FROM bronze_macro
    ) WHERE rn = 1""",
    "dedup_prices": f"""WITH {BRONZE_PRICES} SELECT date, ticker, open, high, low, close, volume FROM (
      SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY close ASC NULLS LAST, volume ASC NULLS LAST,
        open ASC NULLS LAST, high ASC NULLS LAST, low ASC NULLS LAST) AS rn FROM bronze_prices
    ) WHERE rn = 1""",
    # gold and its parts
    "metadata_enrich": f"WITH {SILVER_PRICES}, {DIMENSION.lstrip()} SELECT s.date, s.ticker, d.company_name, d.sector, "
    "s.open, s.high, s.low, s.close, s.volume FROM stg_prices s LEFT JOIN dim d USING (ticker)",
    "daily_return": f"WITH {SILVER_PRICES} SELECT date, ticker, close, "
    "close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS daily_return FROM stg_prices",
    "sma_7": f"WITH {SILVER_PRICES} SELECT date, ticker, avg(close) OVER (PARTITION BY ticker ORDER BY date "
    "ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS sma_7 FROM stg_prices",
    "sma_30": f"WITH {SILVER_PRICES} SELECT date, ticker, avg(close) OVER (PARTITION BY ticker ORDER BY date "
    "ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS sma_30 FROM stg_prices",
    "gold_market_daily": GOLD_MARKET_DAILY,
    "ordered_output": GOLD_MARKET_DAILY + " ORDER BY ticker, date",
    "macro_pivot": f"WITH {SILVER_MACRO}, {MACRO_PIVOT.lstrip()} SELECT * FROM macro_pivot",
    "running_observation_count": f"WITH {SILVER_MACRO}, {MACRO_PIVOT.lstrip()} SELECT date, ipca_monthly, "
    "count(ipca_monthly) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ipca_fill_group "
    "FROM macro_pivot",
    "forward_fill": f"WITH {SILVER_MACRO}, {MACRO_PIVOT.lstrip()} SELECT date, ipca_monthly, "
    "last_value(ipca_monthly IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) "
    "AS ipca_monthly_last_known FROM macro_pivot",
    "gold_macro_wide": GOLD_MACRO_WIDE,
    "fx_change": f"WITH {GOLD_MACRO} SELECT * FROM fx",
    "basket_return": f"WITH {GOLD_MARKET} SELECT date, avg(daily_return) AS daily_return FROM gold_market GROUP BY date",
    "basket_macro_align": f"WITH {ALL_GOLD}, {PAIRS} SELECT * FROM aligned",
    "complete_pairs_filter": f"WITH {ALL_GOLD}, {PAIRS} SELECT * FROM pairs",
    "gold_macro_market_correlation": GOLD_MACRO_MARKET_CORRELATION,
    "correlation_tiles": f"""WITH c AS ({GOLD_MACRO_MARKET_CORRELATION})
      SELECT 1 AS position, 'corr_basket_selic' AS label, format('{{:,.2f}}', corr_basket_selic) AS value FROM c
      UNION ALL SELECT 2, 'corr_basket_usd_brl', format('{{:,.2f}}', corr_basket_usd_brl) FROM c
      UNION ALL SELECT 3, 'n_observations', format('{{:,d}}', n_observations) FROM c""",
    "series_relative_change": f"""WITH {SILVER_MACRO} SELECT series, date, value,
      CASE WHEN lag(value) OVER w <> 0 THEN value / lag(value) OVER w - 1 END AS change
      FROM stg_macro WINDOW w AS (PARTITION BY series ORDER BY date)""",
    "sector_basket_return": f"""WITH {GOLD_MARKET} SELECT date, sector, avg(daily_return) AS daily_return,
      count(*) AS n_tickers, count(daily_return) AS n_returns FROM gold_market GROUP BY date, sector""",
    "ticker_macro_correlation": f"""WITH {ALL_GOLD},
      p AS (SELECT g.ticker, g.daily_return, f.usd_brl_change FROM gold_market g LEFT JOIN fx f USING (date))
      SELECT ticker, count(CASE WHEN daily_return IS NOT NULL AND usd_brl_change IS NOT NULL THEN 1 END) AS n_pairs,
        {_pearson('daily_return', 'usd_brl_change')} AS corr_usd_brl
      FROM p GROUP BY ticker""",
    "ticker_price_series": f"WITH {GOLD_MARKET} SELECT date, close, sma_7, sma_30 FROM gold_market "
    "WHERE ticker = 'XBOVA11.SA' ORDER BY date",
    "macro_series_select": f"WITH {GOLD_MACRO} SELECT date, selic_daily FROM gold_wide ORDER BY date",
    "latest_date_snapshot": f"WITH {GOLD_MARKET} SELECT * FROM gold_market "
    "WHERE date = (SELECT max(date) FROM gold_market)",
    "latest_returns_ranked": f"""WITH {GOLD_MARKET} SELECT ticker, company_name, daily_return,
      daily_return * 100 AS return_pct, CASE WHEN daily_return >= 0 THEN 'gain' ELSE 'loss' END AS direction
      FROM gold_market WHERE date = (SELECT max(date) FROM gold_market)
      ORDER BY daily_return DESC NULLS LAST, ticker ASC""",
    # checks and profiles
    "check_not_null": f"""WITH {BRONZE_PRICES}
      SELECT 'date' AS column_name, count(*) FILTER (WHERE date IS NULL) AS failures FROM bronze_prices
      UNION ALL SELECT 'ticker', count(*) FILTER (WHERE ticker IS NULL) FROM bronze_prices
      UNION ALL SELECT 'open', count(*) FILTER (WHERE open IS NULL) FROM bronze_prices
      UNION ALL SELECT 'high', count(*) FILTER (WHERE high IS NULL) FROM bronze_prices
      UNION ALL SELECT 'low', count(*) FILTER (WHERE low IS NULL) FROM bronze_prices
      UNION ALL SELECT 'close', count(*) FILTER (WHERE close IS NULL) FROM bronze_prices
      UNION ALL SELECT 'volume', count(*) FILTER (WHERE volume IS NULL) FROM bronze_prices""",
    "check_unique": "SELECT ticker, count(*) AS row_count FROM ticker_catalog WHERE ticker IS NOT NULL "
    "GROUP BY ticker HAVING count(*) > 1",
    "check_unique_combination": f"WITH {BRONZE_PRICES} SELECT date, ticker, count(*) AS row_count FROM bronze_prices "
    "GROUP BY date, ticker HAVING count(*) > 1",
    "check_accepted_values": f"WITH {BRONZE_MACRO} SELECT series, count(*) AS row_count FROM bronze_macro "
    "WHERE series IS NOT NULL AND series NOT IN ('selic_daily', 'ipca_monthly', 'usd_brl') GROUP BY series",
    "check_between": f"WITH {BRONZE_PRICES} SELECT count(*) FILTER (WHERE close IS NOT NULL AND NOT close > 0) "
    "AS failures, count(close) AS checked FROM bronze_prices",
    "series_coverage": f"WITH {BRONZE_MACRO} SELECT series, min(date) AS first_date, max(date) AS last_date, "
    "count(*) AS n_obs FROM bronze_macro GROUP BY series",
    "ticker_coverage": f"WITH {BRONZE_PRICES} SELECT ticker, min(date) AS first_date, max(date) AS last_date, "
    "count(*) AS n_bars FROM bronze_prices GROUP BY ticker",
    "table_row_counts": f"""WITH {ALL_GOLD}
      SELECT 'macro_indicators' AS table_name, (SELECT count(*) FROM bronze_macro) AS row_count
      UNION ALL SELECT 'market_prices', (SELECT count(*) FROM bronze_prices)
      UNION ALL SELECT 'gold_macro_wide', (SELECT count(*) FROM gold_wide)
      UNION ALL SELECT 'gold_market_daily', (SELECT count(*) FROM gold_market)""",
    "run_summary": """SELECT run_id,
      count(*) FILTER (WHERE starts_with(unique_id, 'test.') AND status = 'pass') AS tests_passed,
      count(*) FILTER (WHERE starts_with(unique_id, 'test.')) AS tests_total,
      count(*) FILTER (WHERE starts_with(unique_id, 'model.') AND status = 'success') AS models_succeeded,
      count(*) FILTER (WHERE starts_with(unique_id, 'model.')) AS models_total
      FROM (SELECT DISTINCT * FROM run_results) GROUP BY run_id""",
    "bar_revisions": f"""WITH {PRIMARY_NORMALIZED}
      SELECT ticker, date, count(DISTINCT landed_at) AS landings,
        list(close ORDER BY landed_at ASC, close ASC NULLS FIRST)[1] AS first_close, list(close ORDER BY landed_at DESC, close DESC NULLS LAST)[1] AS final_close
      FROM primary_norm GROUP BY ticker, date HAVING count(DISTINCT landed_at) >= 2""",
    "scalar_strings": """SELECT ticker,
      CASE WHEN ends_with(ticker, '.SA') THEN ticker[1:length(ticker) - 3] ELSE ticker END AS symbol,
      ends_with(ticker, '.SA') AS is_listed_suffix
      FROM (SELECT ticker FROM primary_bars UNION SELECT ticker FROM fallback_payloads)""",
    "scalar_numbers": f"""WITH {JUDGED_INDICATOR_FETCHES}
      SELECT valor, {_NUMBER} AS value,
        CASE WHEN {_NUMBER} IS NOT NULL THEN format('{{:,.2f}}', {_NUMBER}) END AS formatted
      FROM (SELECT DISTINCT o.valor AS valor FROM (
              SELECT unnest(obs) AS o FROM judged_fetches WHERE reason IS NULL OR reason = 'bad_date'))
      WHERE valor IS NOT NULL""",
}

# Streams, once drained, equal their batch counterparts.
BY_JOB["stream_primary_bars_bronze"] = f"WITH {BRONZE_PRICES} SELECT * FROM primary_kept"
BY_JOB["bronze_prices_upsert"] = BY_JOB["stream_primary_bars_bronze"]
BY_JOB["stream_indicator_payloads_bronze"] = BY_JOB["bronze_macro_load"]
BY_JOB["stream_gold_market_daily"] = "WITH " + GOLD_MARKET.replace(
    "FROM bronze_prices WHERE close > 0", "FROM primary_kept WHERE close > 0"
) + " SELECT * FROM gold_market"
BY_JOB["stream_latest_close"] = f"""WITH {PRIMARY_NORMALIZED}
  SELECT ticker, l.date AS date, l.close AS close, l.landed_at AS landed_at FROM (
    SELECT ticker, max({{'date': date, 'landed_at': landed_at, 'close': "Close"}}) AS l
    FROM (SELECT ticker, TRY_CAST(substr("Date", 1, 19) AS TIMESTAMP) AS date, landed_at, "Close" FROM primary_bars)
    GROUP BY ticker)"""
BY_JOB["stream_invalid_close_counts"] = """SELECT ticker, count(*) AS rows,
  count(*) FILTER (WHERE "Close" IS NULL OR isnan("Close")) AS missing_close,
  count(*) FILTER (WHERE NOT isnan("Close") AND "Close" <= 0) AS nonpositive_close
  FROM primary_bars GROUP BY ticker"""
BY_JOB["fallback_payload_parse"] = f"""SELECT ticker, landed_at, make_timestamp(CAST(b.date AS BIGINT) * 1000000) AS date,
    CASE WHEN isnan(b.open) THEN NULL ELSE b.open END AS open,
    CASE WHEN isnan(b.high) THEN NULL ELSE b.high END AS high,
    CASE WHEN isnan(b.low) THEN NULL ELSE b.low END AS low,
    CASE WHEN isnan(b.close) THEN NULL ELSE b.close END AS close,
    CAST(CASE WHEN isnan(b.volume) THEN NULL ELSE b.volume END AS BIGINT) AS volume
  FROM (SELECT ticker, landed_at, unnest(try(from_json(try(json_extract(payload, '$.results[0].historicalDataPrice')),
                                            {_BARS_TYPE}))) AS b FROM fallback_payloads)
  WHERE make_timestamp(CAST(b.date AS BIGINT) * 1000000) >= TIMESTAMP '2019-01-01'"""
BY_JOB["source_failover"] = f"""WITH {BRONZE_PRICES},
  p AS (SELECT ticker, count(*) AS n FROM primary_kept GROUP BY ticker),
  f AS (SELECT ticker, count(*) AS n FROM fallback_rows WHERE date >= TIMESTAMP '2019-01-01' GROUP BY ticker),
  t AS (SELECT ticker FROM primary_bars UNION SELECT ticker FROM fallback_payloads UNION SELECT ticker FROM ticker_catalog)
  SELECT t.ticker, CASE WHEN p.n > 0 THEN 'primary' WHEN f.n > 0 THEN 'fallback' ELSE 'none' END AS source,
    coalesce(p.n, f.n, 0) AS rows
  FROM t LEFT JOIN p USING (ticker) LEFT JOIN f USING (ticker) WHERE t.ticker IS NOT NULL"""

# The 21 declared rules over the relations as the jobs build them.
_RELATION_CTE = {
    "macro_indicators": "bronze_macro",
    "market_prices": "bronze_prices",
    "stg_macro_indicators": "stg_macro",
    "stg_market_prices": "stg_prices",
    "gold_macro_wide": "gold_wide",
    "gold_market_daily": "gold_market",
}


def _rule_sql(check: str, relation: str, cols: tuple[str, ...], extra: str = "") -> str:
    src = _RELATION_CTE[relation]
    rule_id = f"{check}:{relation}:{','.join(cols)}"
    if check == "not_null":
        failures = f"(SELECT count(*) FROM {src} WHERE {cols[0]} IS NULL)"
    elif check == "between":
        failures = f"(SELECT count(*) FROM {src} WHERE {cols[0]} IS NOT NULL AND NOT {cols[0]} > 0)"
    elif check == "accepted_values":
        failures = f"(SELECT count(DISTINCT {cols[0]}) FROM {src} WHERE {cols[0]} IS NOT NULL AND {cols[0]} NOT IN ({extra}))"
    elif check == "unique":
        failures = f"(SELECT count(*) FROM (SELECT {cols[0]} FROM {src} WHERE {cols[0]} IS NOT NULL GROUP BY 1 HAVING count(*) > 1))"
    else:
        keys = ", ".join(cols)
        failures = f"(SELECT count(*) FROM (SELECT {keys} FROM {src} GROUP BY {keys} HAVING count(*) > 1))"
    return f"SELECT '{rule_id}' AS rule_id, '{relation}' AS relation, {failures} AS failures"


_SERIES_LIST = "'selic_daily', 'ipca_monthly', 'usd_brl'"
_RULE_ROWS = [
    _rule_sql("not_null", "macro_indicators", ("date",)),
    _rule_sql("not_null", "macro_indicators", ("series",)),
    _rule_sql("not_null", "macro_indicators", ("value",)),
    _rule_sql("not_null", "market_prices", ("date",)),
    _rule_sql("not_null", "market_prices", ("ticker",)),
    _rule_sql("not_null", "market_prices", ("close",)),
    _rule_sql("not_null", "stg_macro_indicators", ("date",)),
    _rule_sql("not_null", "stg_macro_indicators", ("series",)),
    _rule_sql("not_null", "stg_macro_indicators", ("value",)),
    _rule_sql("accepted_values", "stg_macro_indicators", ("series",), _SERIES_LIST),
    _rule_sql("unique_combination", "stg_macro_indicators", ("date", "series")),
    _rule_sql("not_null", "stg_market_prices", ("date",)),
    _rule_sql("not_null", "stg_market_prices", ("ticker",)),
    _rule_sql("not_null", "stg_market_prices", ("close",)),
    _rule_sql("between", "stg_market_prices", ("close",)),
    _rule_sql("unique_combination", "stg_market_prices", ("date", "ticker")),
    _rule_sql("not_null", "gold_macro_wide", ("date",)),
    _rule_sql("unique", "gold_macro_wide", ("date",)),
    _rule_sql("not_null", "gold_market_daily", ("date",)),
    _rule_sql("not_null", "gold_market_daily", ("ticker",)),
    _rule_sql("unique_combination", "gold_market_daily", ("date", "ticker")),
]

QUALITY_SUITE = f"""WITH {ALL_GOLD}
SELECT rule_id, relation, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status, failures
FROM ({' UNION ALL '.join(_RULE_ROWS)})"""

BY_JOB["quality_suite"] = QUALITY_SUITE

# Rolling correlation over the latest 60 complete pairs.
_W60 = "OVER (ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)"
BY_JOB["rolling_basket_fx_correlation"] = f"""WITH {ALL_GOLD}, {PAIRS}
SELECT date, count(*) {_W60} AS n_window,
  CASE WHEN count(*) {_W60} >= 2
        AND min(usd_brl_change) {_W60} < max(usd_brl_change) {_W60}
        AND min(basket_return) {_W60} < max(basket_return) {_W60}
       THEN regr_sxy(basket_return, usd_brl_change) {_W60}
            / sqrt(regr_sxx(basket_return, usd_brl_change) {_W60} * regr_syy(basket_return, usd_brl_change) {_W60})
  END AS corr
FROM pairs"""

_FALLBACK_REASON = """CASE WHEN payload IS NULL THEN 'null'
       WHEN NOT json_valid(payload) THEN 'malformed'
       WHEN coalesce(json_array_length(try(json_extract(payload, '$.results[0].historicalDataPrice'))), 0) = 0
         THEN 'no_results' END"""

BY_JOB["quarantine_report"] = f"""WITH {BRONZE_MACRO}, {BRONZE_PRICES.lstrip()}
SELECT 'indicator' AS feed, c.series AS source_key, l.landed_at, l.reason
FROM latest_fetch l JOIN indicator_catalog c USING (code) WHERE l.reason IS NOT NULL
UNION ALL
SELECT 'fallback', ticker, landed_at, reason FROM (SELECT ticker, landed_at, {_FALLBACK_REASON} AS reason FROM fallback_latest)
WHERE reason IS NOT NULL"""

BY_JOB["fetch_inventory"] = f"""WITH {JUDGED_INDICATOR_FETCHES},
ind_latest AS (
  SELECT code, reason IS NULL AS ok FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY landed_at DESC, payload DESC NULLS LAST) AS rn
    FROM judged_fetches) WHERE rn = 1),
fb_latest AS (
  SELECT ticker, {_FALLBACK_REASON} IS NULL AS ok FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY landed_at DESC, payload DESC NULLS LAST) AS rn
    FROM fallback_payloads) WHERE rn = 1)
SELECT 'indicator' AS feed, CAST(s.code AS VARCHAR) AS source_key, s.fetches, s.first_landed_at, s.last_landed_at,
       l.ok AS latest_ok
FROM (SELECT code, count(*) AS fetches, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
      FROM indicator_payloads GROUP BY code) s LEFT JOIN ind_latest l USING (code)
UNION ALL
SELECT 'fallback', s.ticker, s.fetches, s.first_landed_at, s.last_landed_at, l.ok
FROM (SELECT ticker, count(*) AS fetches, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
      FROM fallback_payloads GROUP BY ticker) s LEFT JOIN fb_latest l USING (ticker)"""

BY_JOB["macro_revisions"] = f"""WITH {JUDGED_INDICATOR_FETCHES},
usable AS (
  SELECT j.*, row_number() OVER (PARTITION BY code ORDER BY landed_at DESC, payload DESC NULLS LAST) AS rk
  FROM judged_fetches j WHERE reason IS NULL AND code IN (SELECT code FROM indicator_catalog)),
two AS (SELECT * FROM usable WHERE rk <= 2 AND code IN (SELECT code FROM usable GROUP BY code HAVING count(*) >= 2)),
obs AS (
  SELECT code, landed_at, rk, {_DAY.replace('data', 'o.data')} AS date, {_NUMBER.replace('valor', 'o.valor')} AS value
  FROM (SELECT code, landed_at, rk, unnest(obs) AS o FROM two)),
per AS (
  SELECT code, date,
    count(*) FILTER (WHERE rk = 1) AS n_latest, count(*) FILTER (WHERE rk = 2) AS n_previous,
    max(value) FILTER (WHERE rk = 1) AS latest_value, max(value) FILTER (WHERE rk = 2) AS previous_value,
    max(landed_at) FILTER (WHERE rk = 1) AS latest_landed_at, max(landed_at) FILTER (WHERE rk = 2) AS previous_landed_at
  FROM obs GROUP BY code, date)
SELECT c.series, p.date, p.previous_value, p.latest_value, p.previous_landed_at, p.latest_landed_at
FROM per p JOIN indicator_catalog c USING (code)
WHERE n_latest = 1 AND n_previous = 1 AND previous_value IS DISTINCT FROM latest_value"""

BY_JOB["layer_publish"] = f"""WITH {ALL_GOLD}
SELECT 'silver' AS layer, 'stg_macro_indicators' AS relation, 'view' AS kind, (SELECT count(*) FROM stg_macro) AS row_count
UNION ALL SELECT 'silver', 'stg_market_prices', 'view', (SELECT count(*) FROM stg_prices)
UNION ALL SELECT 'gold', 'gold_macro_wide', 'table', (SELECT count(*) FROM gold_wide)
UNION ALL SELECT 'gold', 'gold_market_daily', 'table', (SELECT count(*) FROM gold_market)
UNION ALL SELECT 'gold', 'gold_macro_market_correlation', 'table', 1"""
BY_JOB["layer_table_scan"] = GOLD_MARKET_DAILY
BY_JOB["ticker_drawdown"] = f"""WITH {GOLD_MARKET}
SELECT date, ticker, close, max(close) OVER w AS peak_close, close / max(close) OVER w - 1 AS drawdown
FROM gold_market WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

BY_JOB["feed_agreement"] = f"""WITH {BRONZE_PRICES},
fb_any AS (
  SELECT * FROM (
    SELECT f.*, row_number() OVER (PARTITION BY ticker ORDER BY landed_at DESC, payload DESC NULLS LAST) AS rn
    FROM fallback_payloads f) WHERE rn = 1),
fb_bars AS (
  SELECT ticker, make_timestamp(CAST(b.date AS BIGINT) * 1000000) AS date,
    CASE WHEN isnan(b.close) THEN NULL ELSE b.close END AS close
  FROM (SELECT ticker, unnest(try(from_json(try(json_extract(payload, '$.results[0].historicalDataPrice')),
                                           {_BARS_TYPE}))) AS b FROM fb_any)),
p AS (SELECT ticker, CAST(date AS DATE) AS day, min(close) AS primary_close FROM primary_kept
      WHERE close > 0 GROUP BY ticker, day),
f AS (SELECT ticker, CAST(date AS DATE) AS day, min(close) AS fallback_close FROM fb_bars
      WHERE close > 0 AND date >= TIMESTAMP '2019-01-01' GROUP BY ticker, day)
SELECT ticker, day, primary_close, fallback_close, fallback_close / primary_close - 1 AS relative_difference
FROM p JOIN f USING (ticker, day)"""

BY_JOB["build_incidents"] = """WITH outcomes AS (
  SELECT unique_id, run_id, run_time, bool_and(status IN ('pass', 'success')) AS good
  FROM run_results JOIN (SELECT run_id, max(completed_at) AS run_time FROM run_results GROUP BY run_id) USING (run_id)
  WHERE run_time IS NOT NULL AND status <> 'skipped' GROUP BY ALL)
SELECT unique_id, arg_min(run_id, (run_time, run_id)), arg_max(run_id, (run_time, run_id)), count(*), min(run_time), next_good
FROM (SELECT f.*, (SELECT min(g.run_time) FROM outcomes g WHERE g.good AND g.unique_id = f.unique_id
                   AND (g.run_time, g.run_id) > (f.run_time, f.run_id)) AS next_good FROM outcomes f WHERE NOT good)
GROUP BY unique_id, next_good"""

BY_JOB["monthly_real_returns"] = f"""WITH {ALL_GOLD},
closes AS (SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month, arg_max(close, date) AS last_close
           FROM gold_market GROUP BY ALL),
rates AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month,
  product(1 + value / 100) FILTER (WHERE series = 'selic_daily') - 1 AS selic_return,
  product(1 + value / 100) FILTER (WHERE series = 'ipca_monthly') - 1 AS inflation FROM stg_macro GROUP BY ALL)
SELECT c.ticker, c.month, c.last_close, c.last_close / b.last_close - 1 AS nominal_return, selic_return, inflation,
  c.last_close / b.last_close / nullif(1 + selic_return, 0) - 1, c.last_close / b.last_close / nullif(1 + inflation, 0) - 1
FROM closes c LEFT JOIN closes b ON b.ticker = c.ticker AND b.month = c.month - INTERVAL 1 MONTH
LEFT JOIN rates r ON r.month = c.month"""

BY_JOB["sma_crossover_trades"] = f"""WITH {GOLD_MARKET},
full_rows AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS n FROM gold_market)
              WHERE n >= 30),
marked AS (SELECT *, sma_7 > sma_30 * (1 + 1e-9) AS above FROM full_rows),
entries AS (SELECT e.* FROM marked e JOIN marked p ON p.ticker = e.ticker AND p.n = e.n - 1 WHERE e.above AND NOT p.above),
ends AS (SELECT e.ticker, e.n, min(x.n) AS exit_n FROM entries e JOIN marked x ON x.ticker = e.ticker AND x.n > e.n
         AND NOT x.above GROUP BY ALL)
SELECT e.ticker, e.date, e.close, x.date, x.close, x.n - e.n, x.close / e.close - 1
FROM entries e LEFT JOIN ends USING (ticker, n) LEFT JOIN marked x ON x.ticker = e.ticker AND x.n = exit_n"""

BY_JOB["macro_vintage_history"] = f"""WITH {PARSED_INDICATOR_FETCHES},
f AS (SELECT series, landed_at, row_number() OVER w AS n, lead(landed_at) OVER w AS replaced_at
      FROM (SELECT DISTINCT series, landed_at FROM parsed_fetches JOIN indicator_catalog USING (code))
      WINDOW w AS (PARTITION BY series ORDER BY landed_at)),
v AS (SELECT series, date, landed_at, n, replaced_at, max(value) AS value
      FROM parsed_fetches JOIN indicator_catalog USING (code) JOIN f USING (series, landed_at)
      WHERE value IS NOT NULL AND date >= TIMESTAMP '2019-01-01' GROUP BY ALL),
s AS (SELECT *, coalesce(lag(n) OVER w = n - 1 AND lag(value) OVER w = value, false) AS goes_on
      FROM v WINDOW w AS (PARTITION BY series, date ORDER BY n)),
r AS (SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY series, date ORDER BY n) AS run FROM s)
SELECT series, date, any_value(value), min(landed_at), arg_max_null(replaced_at, n) FROM r GROUP BY series, date, run"""

_KNOWN = "landed_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'"
_EARLIER_GOLD_MARKET = GOLD_MARKET.replace("  FROM primary_bars\n", f"  FROM primary_bars WHERE {_KNOWN}\n").replace(
    "FROM fallback_payloads f WHERE", f"FROM fallback_payloads f WHERE {_KNOWN} AND"
)
BY_JOB["gold_restatements"] = f"""WITH a AS (WITH {GOLD_MARKET} SELECT * FROM gold_market),
b AS (WITH {_EARLIER_GOLD_MARKET} SELECT * FROM gold_market)
SELECT date, ticker, CASE WHEN b.close IS NULL THEN 'added' WHEN a.close IS NULL THEN 'removed' ELSE 'changed' END,
  b.close, a.close, b.daily_return, a.daily_return
FROM b FULL JOIN a USING (date, ticker)
WHERE b.close IS DISTINCT FROM a.close OR b.daily_return IS DISTINCT FROM a.daily_return"""

BY_JOB["missing_bars"] = f"""WITH {SILVER_PRICES},
fb AS (SELECT ticker, CAST(make_timestamp(CAST(b.date AS BIGINT) * 1000000) AS DATE) AS day
  FROM (SELECT ticker, unnest(try(from_json(try(json_extract(payload, '$.results[0].historicalDataPrice')),
                                            {_BARS_TYPE}))) AS b
        FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY landed_at DESC, payload DESC NULLS LAST) AS rn
              FROM fallback_payloads) WHERE rn = 1)
  WHERE b.close > 0 AND NOT isnan(b.close) AND make_timestamp(CAST(b.date AS BIGINT) * 1000000) >= TIMESTAMP '2019-01-01'),
have AS (SELECT DISTINCT ticker, CAST(date AS DATE) AS day FROM stg_prices),
span AS (SELECT ticker, min(day) AS a, max(day) AS z FROM have WHERE ticker IN (SELECT ticker FROM ticker_catalog) GROUP BY 1),
gone AS (SELECT ticker, day FROM span JOIN (SELECT DISTINCT day FROM have) ON day > a AND day < z
         EXCEPT SELECT ticker, day FROM have)
SELECT ticker, day,
  (ticker, day) IN (SELECT (ticker, CAST(date AS DATE)) FROM bronze_prices),
  (lower(trim(ticker)), day) IN (SELECT (lower(trim(ticker)), day) FROM have),
  (ticker, day) IN (SELECT (ticker, day) FROM fb) FROM gone"""

BY_JOB["momentum_deciles"] = f"""WITH {GOLD_MARKET},
c AS (SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month, arg_max(close, date) AS last_close
      FROM gold_market GROUP BY ALL),
m AS (SELECT c.ticker, c.month, c.last_close / p.last_close - 1 AS past_return, n.last_close / c.last_close - 1 AS next_return
      FROM c JOIN c p ON p.ticker = c.ticker AND p.month = c.month - INTERVAL 12 MONTH
      JOIN c n ON n.ticker = c.ticker AND n.month = c.month + INTERVAL 1 MONTH),
d AS (SELECT *, 1 + 10 * (row_number() OVER (PARTITION BY month ORDER BY past_return, ticker) - 1)
                // count(*) OVER (PARTITION BY month) AS decile FROM m)
SELECT month, decile, count(*), avg(past_return), avg(next_return) FROM d GROUP BY ALL"""

# The value of each macro observation in the last accepted fetch of its series.
_KNOWN_NOW = f"""
{PARSED_INDICATOR_FETCHES},
known AS (
  SELECT series, CAST(date AS DATE) AS day, max(value) AS value
  FROM (SELECT *, max(landed_at) OVER (PARTITION BY series) AS newest FROM parsed_fetches JOIN indicator_catalog USING (code))
  WHERE landed_at = newest AND value IS NOT NULL AND date >= TIMESTAMP '2019-01-01' GROUP BY ALL)"""

BY_JOB["growth_comparison"] = f"""WITH {GOLD_MARKET}, {_KNOWN_NOW.lstrip()},
b AS (SELECT CAST(date AS DATE) AS day, coalesce(avg(daily_return), 0) AS r FROM gold_market GROUP BY ALL),
s AS (SELECT min(day) AS base FROM b),
usd AS (SELECT day, value FROM known, s WHERE series = 'usd_brl' AND value > 0 AND day >= base)
SELECT day, (SELECT product(1 + r) FROM b x WHERE x.day <= b.day),
  coalesce((SELECT product(1 + value / 100) FROM known k, s WHERE series = 'selic_daily' AND k.day >= base AND k.day < b.day), 1),
  coalesce((SELECT product(1 + value / 100) FROM known k, s WHERE series = 'ipca_monthly'
            AND k.day >= date_trunc('month', base) AND k.day < date_trunc('month', b.day)), 1),
  (SELECT arg_max(value, u.day) / arg_min(value, u.day) FROM usd u WHERE u.day <= b.day)
FROM b"""

BY_JOB["rate_change_reaction"] = f"""WITH {GOLD_MARKET}, {_KNOWN_NOW.lstrip()},
changes AS (SELECT * FROM (SELECT day AS change_date, lag(value) OVER (ORDER BY day) AS old_rate, value AS new_rate
                           FROM known WHERE series = 'selic_daily') WHERE old_rate <> new_rate),
g AS (SELECT ticker, date, close, row_number() OVER (PARTITION BY ticker ORDER BY date) AS n FROM gold_market),
base AS (SELECT change_date, old_rate, new_rate, ticker, max(n) AS n FROM changes JOIN g ON date < change_date GROUP BY ALL),
moves AS (SELECT base.*, b.close / e.close - 1 AS before, l.close / b.close - 1 AS after FROM base
  JOIN g b USING (ticker, n) JOIN g e ON e.ticker = base.ticker AND e.n = base.n - 5
  JOIN g l ON l.ticker = base.ticker AND l.n = base.n + 5)
SELECT m.change_date, sector, old_rate, new_rate, count(*), avg(before), avg(after),
  avg(after) - any_value(overall)
FROM (SELECT *, avg(after) OVER (PARTITION BY change_date) AS overall FROM moves) m LEFT JOIN (SELECT DISTINCT ticker, sector FROM ticker_catalog) USING (ticker) GROUP BY ALL"""

BY_JOB["suspect_prices"] = f"""WITH {GOLD_MARKET},
g AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS n FROM gold_market),
t AS (SELECT g.ticker, g.n, median(abs(u.daily_return)) AS typical FROM g JOIN g u ON u.ticker = g.ticker
      AND u.n BETWEEN g.n - 60 AND g.n - 1 GROUP BY ALL HAVING count(u.daily_return) = 60),
j AS (SELECT g.*, typical, p.close AS previous, x.close AS following,
        CASE WHEN x.close IS NULL THEN 'latest'
             WHEN abs(x.close / p.close - 1) > 2 * typical * (1 + 1e-9) THEN 'step' ELSE 'spike' END AS kind
      FROM g JOIN t USING (ticker, n) JOIN g p ON p.ticker = g.ticker AND p.n = g.n - 1
      LEFT JOIN g x ON x.ticker = g.ticker AND x.n = g.n + 1
      WHERE typical > 0 AND abs(g.daily_return) > 5 * typical * (1 + 1e-9))
SELECT date, ticker, close, previous, following, daily_return, typical, kind FROM j
WHERE kind = 'spike' OR (ticker, n - 1) NOT IN (SELECT (ticker, n) FROM j WHERE kind = 'spike')"""

BY_JOB["closest_peers"] = f"""WITH {GOLD_MARKET},
r AS (SELECT ticker, CAST(date AS DATE) AS day, arg_max_null(daily_return, date) AS x FROM gold_market GROUP BY ALL),
p AS (SELECT a.ticker, b.ticker AS peer, count(*) AS common_days, {_pearson('a.x', 'b.x')} AS correlation
      FROM r a JOIN r b ON a.day = b.day AND a.ticker <> b.ticker WHERE a.x IS NOT NULL AND b.x IS NOT NULL GROUP BY ALL
      HAVING count(*) >= 60)
SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer) AS position, peer, common_days, correlation
FROM p WHERE correlation IS NOT NULL QUALIFY position <= 10"""

BY_JOB["price_history_repair"] = f"""WITH {SILVER_PRICES},
valid AS (SELECT * REPLACE (upper(trim(ticker)) AS ticker) FROM primary_dated WHERE close > 0),
kept AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY landed_at DESC, close DESC,
  volume DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) = 1)
SELECT date, ticker, open, high, low, close, volume, close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1,
  (ticker, date) NOT IN (SELECT (ticker, date) FROM stg_prices) FROM kept"""

BY_JOB["stream_intraday_candles"] = """WITH s AS (
  SELECT ticker, date_trunc('hour', landed_at AT TIME ZONE 'UTC') AS hour, landed_at, "Close" AS c, "Volume" AS v
  FROM primary_bars WHERE "Close" > 0 AND NOT isnan("Close") AND landed_at >= CAST("Date" AS TIMESTAMPTZ)
    AND landed_at < CAST("Date" AS TIMESTAMPTZ) + INTERVAL 24 HOUR)
SELECT ticker, hour, arg_min(c, (landed_at, c)), max(c), min(c), arg_max(c, (landed_at, c)), max(v) FROM s GROUP BY ALL"""
