"""Time-series operators: pivot, lagged ratios, moving averages and filling.

Windows count rows, not days: a gap or a dropped bar is spanned, and moving
averages have no warm-up (the first average equals the first value).

Per-entity operators take ``partition_by`` and must be given one on fact
tables.  The calendar-wide operators (:func:`running_count`,
:func:`forward_fill`, :func:`previous_ratio` without a partition) run in a
single partition; they are only applied to tables already reduced to one
row per date, whose size is bounded by the calendar, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numbers import ratio_minus_one


def _ordered(partition_by: Sequence[str] | None, order_by: str):
    w = Window.orderBy(order_by)
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(order_by)
    return w


def pivot_series(
    df: DataFrame,
    series: Sequence[str],
    key: str = "date",
    name_col: str = "series",
    value_col: str = "value",
    aliases: Sequence[str] | None = None,
) -> DataFrame:
    """Long to wide: one row per ``key``, the greatest value of each named series.

    Keys present only for other series still get a row (all nulls).  Written
    as conditional aggregates, which plan as one hash aggregate with partial
    aggregation (``.pivot()`` without values would add a distinct pass).
    """
    aliases = list(aliases) if aliases is not None else list(series)
    aggs = [
        F.max(F.when(F.col(name_col) == F.lit(s), F.col(value_col))).alias(a)
        for s, a in zip(series, aliases)
    ]
    return df.groupBy(key).agg(*aggs)


def previous_ratio(
    value: str,
    order_by: str = "date",
    partition_by: Sequence[str] | None = None,
) -> Column:
    """``value / previous row's value - 1`` in ``order_by`` order.

    Nulls are not skipped: a null on either row gives null, and so does a
    previous value of 0.  Null on the first row.
    """
    w = _ordered(partition_by, order_by)
    return ratio_minus_one(F.col(value), F.lag(value).over(w))


def moving_average(
    value: str,
    rows: int,
    order_by: str = "date",
    partition_by: Sequence[str] | None = None,
) -> Column:
    """Mean of ``value`` over this row and up to ``rows - 1`` rows before it."""
    w = _ordered(partition_by, order_by).rowsBetween(-(rows - 1), Window.currentRow)
    return F.avg(value).over(w)


def running_count(value: str, order_by: str = "date", partition_by: Sequence[str] | None = None) -> Column:
    """Number of non-null ``value`` rows up to and including this one."""
    w = _ordered(partition_by, order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.count(value).over(w)


def forward_fill(value: str, order_by: str = "date", partition_by: Sequence[str] | None = None) -> Column:
    """Last non-null ``value`` on or before this row; leading nulls stay null.

    One window with ``last(..., ignorenulls)`` gives the same result as
    labelling fill groups with :func:`running_count` and taking each group's
    value, without the second pass.
    """
    w = _ordered(partition_by, order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(value, ignorenulls=True).over(w)


def running_peak(value: str, order_by: str = "date", partition_by: Sequence[str] | None = None) -> Column:
    """Greatest ``value`` on or before this row."""
    w = _ordered(partition_by, order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.max(value).over(w)
