"""Feed audits: revisions between fetches and landings, and fetch inventories.

All of them judge or compare fetches on the executors.  Where a fetch has
to be picked (latest, previous), the choice is made on a narrow
``(key, landed_at, payload hash)`` projection and the payloads are joined
back, so large payloads are not shuffled to rank them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.fetches import latest_fetch_per_key
from tidemark.sources.indicator_feed import judge_indicator_fetches, parse_indicator_fetches
from tidemark.sources.price_feeds import judge_fallback_fetches


def macro_revisions(fetches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Observations whose value changed between a series' two latest usable fetches.

    A fetch is usable when it parses to at least one row.  Only dates that
    occur exactly once in each of the two fetches are compared; null against
    a number is a change, two nulls are not.
    """
    names = catalog.select("code", "series").where(F.col("code").isNotNull())
    codes = names.select("code").distinct()
    tagged = fetches.join(codes, "code", "left_semi").withColumn("_tie", F.xxhash64("payload"))
    # Usability needs the parsed payload, but only the verdict leaves the scan.
    verdicts = judge_indicator_fetches(tagged).select(
        "code", "landed_at", "_tie", F.col("reason").isNull().alias("usable")
    )
    w = Window.partitionBy("code").orderBy(F.col("landed_at").desc(), F.col("_tie").desc())
    ranked = (
        verdicts.where("usable")
        .dropDuplicates(["code", "landed_at", "_tie"])
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= 2)
    )
    has_two = ranked.groupBy("code").agg(F.max("_rank").alias("_n")).where(F.col("_n") == 2).select("code")
    picked = ranked.join(has_two, "code", "left_semi")
    chosen = tagged.join(picked, ["code", "landed_at", "_tie"], "inner").dropDuplicates(["code", "landed_at", "_tie"])
    rows = parse_indicator_fetches(chosen, keep=["code", "landed_at", "_rank"])
    latest, previous = F.col("_rank") == 1, F.col("_rank") == 2
    per_date = rows.groupBy("code", "date").agg(
        F.count_if(latest).alias("_n_latest"),
        F.count_if(previous).alias("_n_previous"),
        F.max(F.when(latest, F.col("value"))).alias("latest_value"),
        F.max(F.when(previous, F.col("value"))).alias("previous_value"),
        F.max(F.when(latest, F.col("landed_at"))).alias("latest_landed_at"),
        F.max(F.when(previous, F.col("landed_at"))).alias("previous_landed_at"),
    )
    changed = per_date.where(
        (F.col("_n_latest") == 1)
        & (F.col("_n_previous") == 1)
        & ~F.col("previous_value").eqNullSafe(F.col("latest_value"))
    )
    return changed.join(names, "code", "inner").select(
        "series", "date", "previous_value", "latest_value", "previous_landed_at", "latest_landed_at"
    )


def bar_revisions(normalized: DataFrame) -> DataFrame:
    """Bars landed more than once: landings, first close and final close.

    ``normalized`` carries ``landed_at``.  Partial aggregation reduces each
    key on the map side, so a heavily re-landed ticker is not a hot task.
    Null closes are kept as values; rows sharing the first (final) landing
    time are settled by the smallest (largest) close, null counting lowest.
    """
    order = F.struct("landed_at", "close")
    per_key = normalized.groupBy("ticker", "date").agg(
        F.count_distinct("landed_at").alias("landings"),
        F.min_by("close", order).alias("first_close"),
        F.max_by("close", order).alias("final_close"),
    )
    return per_key.where(F.col("landings") >= 2).select("ticker", "date", "landings", "first_close", "final_close")


def _inventory(fetches: DataFrame, key: str, judged_latest: DataFrame, feed: str, key_text) -> DataFrame:
    stats = fetches.groupBy(key).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    ok = judged_latest.select(key, F.col("reason").isNull().alias("latest_ok"))
    return stats.join(ok, key, "left").select(
        F.lit(feed).alias("feed"),
        key_text.alias("source_key"),
        "fetches",
        "first_landed_at",
        "last_landed_at",
        "latest_ok",
    )


def fetch_inventory(indicator_fetches: DataFrame, fallback_fetches: DataFrame) -> DataFrame:
    """Per indicator code and per fallback ticker: fetch count, first/last landing, latest usable."""
    ind_latest = judge_indicator_fetches(latest_fetch_per_key(indicator_fetches, ["code"]))
    fb_latest = judge_fallback_fetches(latest_fetch_per_key(fallback_fetches, ["ticker"]))
    indicator = _inventory(indicator_fetches, "code", ind_latest, "indicator", F.col("code").cast("string"))
    fallback = _inventory(fallback_fetches, "ticker", fb_latest, "fallback", F.col("ticker"))
    return indicator.unionByName(fallback)
