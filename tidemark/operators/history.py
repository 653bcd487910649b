"""What changed over time: restated and repaired prices, macro vintages, missing bars and build incidents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.filters import valid_prices
from tidemark.operators.timeseries import previous_ratio
from tidemark.schemas import PRICE_COLUMNS


def restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of two builds of the gold market table that differ in close or daily return.

    One row per date and ticker: 'added' rows are only in ``after``, 'removed'
    ones only in ``before``, 'changed' ones in both.  Nulls equal each other.
    """
    old = before.select("date", "ticker", F.col("close").alias("old_close"), F.col("daily_return").alias("old_return"))
    new = after.select("date", "ticker", F.col("close").alias("new_close"), F.col("daily_return").alias("new_return"))
    same = F.col("old_close").eqNullSafe(F.col("new_close")) & F.col("old_return").eqNullSafe(F.col("new_return"))
    # Silver closes are never null, so a null close means that the side has no row.
    change = (
        F.when(F.col("old_close").isNull(), F.lit("added"))
        .when(F.col("new_close").isNull(), F.lit("removed"))
        .when(~same, F.lit("changed"))
    )
    both = old.join(new, ["date", "ticker"], "full").withColumn("change", change)
    return both.where(F.col("change").isNotNull()).select(
        "date", "ticker", "change", "old_close", "new_close", "old_return", "new_return"
    )


def value_vintages(observations: DataFrame) -> DataFrame:
    """Every value that a series' date has had, with the time from and to which it was known.

    ``observations`` holds all rows of all accepted fetches: ``series,
    landed_at, fetch`` (an identifier that settles equal landing times),
    ``date`` and ``value``.  Each fetch replaces all that is known of its
    series, so a date that a later fetch lacks becomes unknown.
    """
    in_order = Window.partitionBy("series").orderBy("landed_at")
    fetches = (
        observations.groupBy("series", "landed_at")
        .agg(F.max("fetch").alias("fetch"))
        .withColumn("position", F.row_number().over(in_order))
        .withColumn("replaced_at", F.lead("landed_at").over(in_order))
    )
    values = (
        observations.where(F.col("value").isNotNull())
        .groupBy("series", "landed_at", "fetch", "date")
        .agg(F.max("value").alias("value"))
        .join(fetches, ["series", "landed_at", "fetch"])
    )
    # Successive fetches with one value share the difference of both numberings.
    of_value = Window.partitionBy("series", "date", "value").orderBy("position")
    runs = values.withColumn("run", F.col("position") - F.row_number().over(of_value))
    return (
        runs.groupBy("series", "date", "value", "run")
        .agg(F.min("landed_at").alias("known_from"), F.max_by("replaced_at", "position").alias("known_to"))
        .drop("run")
    )


def _day(date: str = "date") -> Column:
    return F.col(date).cast("date").alias("day")


def missing_bars(stg_prices: DataFrame, bronze_prices: DataFrame, fallback: DataFrame, tickers: DataFrame) -> DataFrame:
    """Trading days inside each listed ticker's history on which it has no valid bar.

    A trading day is one on which any ticker has a bar.  Only the gaps between
    a ticker's successive bars are spelled out as days, so the work follows
    what is missing.  ``invalid_bar``, ``other_spelling`` and ``in_fallback``
    tell whether landed data has the day after all.
    """
    present = stg_prices.select("ticker", _day()).distinct()
    next_day = F.lead("day").over(Window.partitionBy("ticker").orderBy("day"))
    gaps = (
        present.join(tickers.select("ticker").distinct(), "ticker", "left_semi")
        .withColumn("next_day", next_day)
        .where(F.datediff("next_day", "day") > 1)
        .select("ticker", F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next_day", 1))).alias("day"))
    )
    missing = gaps.join(present.select("day").distinct(), "day", "left_semi")

    rejected = bronze_prices.select("ticker", _day(), F.lit(True).alias("invalid"), F.lit(False).alias("fallback"))
    elsewhere = fallback.where(F.col("close") > 0).select(
        "ticker", _day(), F.lit(False).alias("invalid"), F.lit(True).alias("fallback")
    )
    landed = (
        rejected.unionByName(elsewhere)
        .groupBy("ticker", "day")
        .agg(F.max("invalid").alias("invalid"), F.max("fallback").alias("fallback"))
    )
    spelling = F.lower(F.regexp_replace("ticker", r"^\s+|\s+$", "")).alias("spelling")
    spelled = present.select(spelling, "day").distinct().withColumn("spelled", F.lit(True))
    return (
        missing.join(landed, ["ticker", "day"], "left")
        .withColumn("spelling", spelling)
        .join(spelled, ["spelling", "day"], "left")
        .select(
            "ticker",
            "day",
            F.coalesce("invalid", F.lit(False)).alias("invalid_bar"),
            F.coalesce("spelled", F.lit(False)).alias("other_spelling"),
            F.coalesce("fallback", F.lit(False)).alias("in_fallback"),
        )
    )


def build_incidents(run_results: DataFrame) -> DataFrame:
    """Unbroken series of failing runs of each node, with the time of recovery.

    Runs are ordered by their last completion; those without any are left
    out.  A run in which a node was skipped or has no status says nothing
    about it.
    """
    good = F.col("status").isin("pass", "success")
    run_time = F.max("completed_at").over(Window.partitionBy("run_id"))
    outcomes = (
        run_results.withColumn("run_time", run_time)
        .where(F.col("run_time").isNotNull() & F.col("status").isNotNull() & (F.col("status") != "skipped"))
        .groupBy("unique_id", "run_id", "run_time")
        .agg(F.min(good).alias("good"))
    )
    earlier = (
        Window.partitionBy("unique_id").orderBy("run_time", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    )
    # Failing runs and the good run that ends them have the same number of good runs before them.
    run = F.when(~F.col("good"), F.struct("run_time", "run_id"))
    return (
        outcomes.withColumn("recoveries", F.count_if("good").over(earlier))
        .groupBy("unique_id", "recoveries")
        .agg(
            F.min(run).alias("first"),
            F.max(run).alias("last"),
            F.count(run).alias("failed_runs"),
            F.max(F.when(F.col("good"), F.col("run_time"))).alias("recovered_at"),
        )
        .where(F.col("failed_runs") > 0)
        .select(
            "unique_id",
            F.col("first.run_id").alias("first_run_id"),
            F.col("last.run_id").alias("last_run_id"),
            "failed_runs",
            F.col("first.run_time").alias("started_at"),
            "recovered_at",
        )
    )


def repaired_prices(landed_bars: DataFrame, stg_prices: DataFrame) -> DataFrame:
    """The last valid bar of every ticker and date from all landings and spellings, with its daily return.

    ``landed_bars`` are normalised bars with ``landed_at``.  ``recovered``
    tells that ``stg_prices`` lacks the bar.  The rank is limited to 1, so
    that bars landed many times are thinned out before they are shuffled.
    """
    ticker = F.upper(F.regexp_replace("ticker", r"^\s+|\s+$", ""))
    order = [F.desc_nulls_last(c) for c in ("landed_at", "close", "volume", "open", "high", "low")]
    last_valid = Window.partitionBy("ticker", "date").orderBy(*order)
    bars = (
        valid_prices(landed_bars)
        .withColumn("ticker", ticker)
        .withColumn("place", F.row_number().over(last_valid))
        .where("place = 1")
        .select(*PRICE_COLUMNS, previous_ratio("close", partition_by=["ticker"]).alias("daily_return"))
    )
    published = stg_prices.select("ticker", "date", F.lit(False).alias("recovered"))
    return bars.join(published, ["ticker", "date"], "left").select(
        *bars.columns, F.coalesce("recovered", F.lit(True)).alias("recovered")
    )
