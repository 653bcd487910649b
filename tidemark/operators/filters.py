"""Row filters used between layers.  Each keeps rows unchanged and repeats intact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.price_feeds import start_of_day


def history_window(df: DataFrame, start_date: str, date_col: str = "date") -> DataFrame:
    """Rows dated on or after midnight of ``start_date`` (the boundary day is kept)."""
    return df.where(F.col(date_col) >= start_of_day(start_date))


def drop_null_observations(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Observations with a non-null value; zero and negative values stay."""
    return df.where(F.col(value_col).isNotNull())


def valid_prices(df: DataFrame, close_col: str = "close") -> DataFrame:
    """Bars with a non-null, strictly positive close.  Other fields are not checked."""
    return df.where(F.col(close_col) > 0)


def complete_pairs(df: DataFrame, a: str = "basket_return", b: str = "usd_brl_change") -> DataFrame:
    """Rows where both sides of a pair are present; other columns may be null."""
    return df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
