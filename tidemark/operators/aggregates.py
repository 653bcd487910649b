"""Aggregations: baskets, correlations, coverage profiles and sketches.

Every aggregate here is decomposable (sums, counts, min/max, regression
sums, quantile and HyperLogLog sketches), so Spark runs a partial aggregate
before the shuffle and a hot key is pre-reduced on each map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.stats import pearson


def basket_return(daily: DataFrame, return_col: str = "daily_return", key: str = "date") -> DataFrame:
    """Equal-weighted mean of the non-null returns per date; null when all are null."""
    return daily.groupBy(key).agg(F.avg(return_col).alias(return_col))


def group_basket_return(
    daily: DataFrame, groups: Sequence[str], return_col: str = "daily_return"
) -> DataFrame:
    """Equal-weighted mean return per group, with row and non-null return counts."""
    return daily.groupBy(*groups).agg(
        F.avg(return_col).alias(return_col),
        F.count(F.lit(1)).alias("n_tickers"),
        F.count(return_col).alias("n_returns"),
    )


def correlation_summary(
    pairs: DataFrame,
    y: str = "basket_return",
    rate: str = "selic_daily",
    change: str = "usd_brl_change",
) -> DataFrame:
    """One row: correlation of ``y`` with the rate level and with the FX change.

    ``n_observations`` counts the rows given (the complete pairs); the rate
    correlation uses only pairs where the rate is present.  An empty input
    still yields one row, with null correlations and a count of 0.
    """
    return pairs.agg(
        pearson(F.col(y), F.col(rate)).alias("corr_basket_selic"),
        pearson(F.col(y), F.col(change)).alias("corr_basket_usd_brl"),
        F.count(F.lit(1)).alias("n_observations"),
    )


def rolling_correlation(
    pairs: DataFrame,
    window: int,
    y: str = "basket_return",
    x: str = "usd_brl_change",
    order_by: str = "date",
) -> DataFrame:
    """Correlation over this row and up to ``window - 1`` rows before it.

    The input has one row per date (bounded by the calendar), so the
    unpartitioned window is a single small task.
    """
    w = Window.orderBy(order_by).rowsBetween(-(window - 1), Window.currentRow)
    return pairs.select(
        order_by,
        F.count(F.lit(1)).over(w).alias("n_window"),
        pearson(F.col(y), F.col(x), window=w).alias("corr"),
    )


def keyed_correlation(pairs: DataFrame, key: str, y: str, x: str, n_alias: str, corr_alias: str) -> DataFrame:
    """Per-key count of complete pairs and their correlation."""
    complete = F.col(x).isNotNull() & F.col(y).isNotNull()
    return pairs.groupBy(key).agg(
        F.count_if(complete).alias(n_alias),
        pearson(F.col(y), F.col(x)).alias(corr_alias),
    )


def coverage(df: DataFrame, key: str, date_col: str = "date", count_alias: str = "n_obs") -> DataFrame:
    """First date, last date and row count per key (repeats and nulls counted)."""
    return df.groupBy(key).agg(
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        F.count(F.lit(1)).alias(count_alias),
    )


def approx_quantiles(
    df: DataFrame,
    key: str,
    value: str,
    probabilities: Sequence[float],
    aliases: Sequence[str],
    accuracy: int = 10_000,
) -> DataFrame:
    """Per-key approximate percentiles plus the exact count of non-null values.

    ``percentile_approx`` keeps a mergeable Greenwald-Khanna summary, so the
    rank error is at most ``n / accuracy`` and each answer is one of the
    observed values.
    """
    q = F.percentile_approx(value, list(probabilities), accuracy).alias("_q")
    out = df.groupBy(key).agg(F.count(value).alias("n_returns"), q)
    return out.select(key, "n_returns", *[F.col("_q")[i].alias(a) for i, a in enumerate(aliases)])


def approx_distinct_per_key(df: DataFrame, key: str, value: str, alias: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``value`` per ``key``."""
    return df.groupBy(key).agg(F.approx_count_distinct(value, rsd).alias(alias))
