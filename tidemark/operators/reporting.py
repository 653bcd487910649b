"""Report datasets and run summaries.

These are the datasets behind the static report and the status record.
Each stays a distributed DataFrame; ordering is applied only where the
order is part of the dataset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import utc_text
from tidemark.functions.numbers import thousands, two_decimals
from tidemark.operators.joins import rows_at_latest


def ticker_price_series(gold_market: DataFrame, ticker: str) -> DataFrame:
    """One ticker's ``date, close, sma_7, sma_30`` in date order (exact ticker match).

    The ticker predicate sits above the per-ticker window, so Catalyst pushes
    it below the window and into the scans.
    """
    return (
        gold_market.where(F.col("ticker") == F.lit(ticker))
        .select("date", "close", "sma_7", "sma_30")
        .orderBy("date")
    )


def macro_series_select(wide: DataFrame, column: str = "selic_daily") -> DataFrame:
    """``date`` and one macro column in date order, nulls kept."""
    if column not in ("selic_daily", "usd_brl"):
        raise ValueError(f"unsupported macro column {column!r}")
    return wide.select("date", column).orderBy("date")


def latest_date_snapshot(gold_market: DataFrame) -> DataFrame:
    """Rows at the table-wide latest date (not each ticker's own latest)."""
    return rows_at_latest(gold_market, "date")


def direction(daily_return: Column) -> Column:
    """'gain' for a return >= 0, otherwise 'loss'; a null return is a loss."""
    return F.when(daily_return >= 0, F.lit("gain")).otherwise(F.lit("loss"))


def latest_returns_ranked(gold_market: DataFrame) -> DataFrame:
    """Latest-date returns, best first (nulls last, ties by ticker), with percent and class."""
    snapshot = latest_date_snapshot(gold_market)
    return snapshot.select(
        "ticker",
        "company_name",
        "daily_return",
        (F.col("daily_return") * 100).alias("return_pct"),
        direction(F.col("daily_return")).alias("direction"),
    ).orderBy(F.col("daily_return").desc_nulls_last(), F.col("ticker").asc())


def correlation_tiles(correlation: DataFrame) -> DataFrame:
    """The three headline figures as ``position, label, value`` text rows."""
    first = correlation.limit(1)
    tiles = F.array(
        F.struct(
            F.lit(1).alias("position"),
            F.lit("corr_basket_selic").alias("label"),
            two_decimals(F.col("corr_basket_selic")).alias("value"),
        ),
        F.struct(
            F.lit(2).alias("position"),
            F.lit("corr_basket_usd_brl").alias("label"),
            two_decimals(F.col("corr_basket_usd_brl")).alias("value"),
        ),
        F.struct(
            F.lit(3).alias("position"),
            F.lit("n_observations").alias("label"),
            thousands(F.col("n_observations")).alias("value"),
        ),
    )
    return first.select(F.inline(tiles))


# ---------------------------------------------------------------- runs

TEST_PREFIX, MODEL_PREFIX = "test.", "model."
TEST_PASSED, MODEL_SUCCEEDED = "pass", "success"


def _run_counts() -> list[Column]:
    uid, status = F.col("unique_id"), F.col("status")
    is_test, is_model = uid.startswith(TEST_PREFIX), uid.startswith(MODEL_PREFIX)
    return [
        F.count_if(is_test & (status == TEST_PASSED)).alias("tests_passed"),
        F.count_if(is_test).alias("tests_total"),
        F.count_if(is_model & (status == MODEL_SUCCEEDED)).alias("models_succeeded"),
        F.count_if(is_model).alias("models_total"),
    ]


def run_summary(run_results: DataFrame) -> DataFrame:
    """Per run: passed and total tests, succeeded and total models.

    Exact repeats of a whole result row count once; seeds and operations
    are ignored.  Prefixes and statuses are compared exactly.
    """
    distinct = run_results.distinct()
    return distinct.groupBy("run_id").agg(*_run_counts())


def latest_run_id(run_results: DataFrame) -> DataFrame:
    """One row: the run with the greatest completion time (ties: greatest id)."""
    best = F.max(F.struct(F.col("completed_at"), F.col("run_id"))).alias("_best")
    return run_results.agg(best).select(F.col("_best.run_id").alias("run_id"))


def run_health(
    run_results: DataFrame,
    gold_market: DataFrame,
    gold_wide: DataFrame,
    run_time: Column,
) -> DataFrame:
    """One status row for the latest run, with gold row counts and a verdict.

    ``all_passed`` is true only when there are tests and all passed; model
    outcomes do not enter it.  The message is ``'<passed>/<total> tests
    passing'`` or ``'unknown'`` when the run has no tests.
    """
    latest = latest_run_id(run_results)
    runs = run_summary(run_results.join(latest, "run_id", "left_semi"))
    # One row even when the run has no results at all.
    counts = latest.join(runs, "run_id", "left")
    market_rows = gold_market.agg(F.count(F.lit(1)).alias("gold_market_daily_rows"))
    wide_rows = gold_wide.agg(F.count(F.lit(1)).alias("gold_macro_wide_rows"))
    # Three one-row frames side by side, joined on a constant key.
    key = F.lit(1).alias("_k")
    combined = (
        counts.select("*", key)
        .join(market_rows.select("*", key), "_k")
        .join(wide_rows.select("*", key), "_k")
    )
    tests_passed, tests_total = F.col("tests_passed"), F.col("tests_total")
    has_tests = F.coalesce(tests_total, F.lit(0)) > 0
    return combined.select(
        "run_id",
        utc_text(run_time).alias("last_run_utc"),
        "tests_passed",
        "tests_total",
        "models_succeeded",
        "models_total",
        "gold_market_daily_rows",
        "gold_macro_wide_rows",
        (has_tests & (tests_passed == tests_total)).alias("all_passed"),
        F.when(has_tests, F.format_string("%d/%d tests passing", tests_passed, tests_total))
        .otherwise(F.lit("unknown"))
        .alias("message"),
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for each named table, repeats counted."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
