"""Tickers whose daily returns move together."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Tickers compared at a time with as many others: a few matrices of this height and the calendar's width.
BLOCK = 512
PAIRS = "ticker string, peer string, common_days bigint, correlation double"


def correlations(a: np.ndarray, b: np.ndarray, least_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Common days and Pearson correlation of each row of ``a`` with each of ``b``; days without a return are NaN.

    The correlation is -inf where there are too few common days or one side is constant over them.
    """
    # Sums of returns near zero lose no digits, and the median resists outliers.
    (x, in_a), (y, in_b) = (
        (np.nan_to_num(m - np.nanmedian(m, axis=1, keepdims=True)), (~np.isnan(m)).astype(float)) for m in (a, b)
    )
    days = in_a @ in_b.T
    n = np.maximum(days, 1)
    sum_x, sum_y, square_x, square_y = x @ in_b.T, in_a @ y.T, x**2 @ in_b.T, in_a @ (y**2).T
    spread_x, spread_y = square_x - sum_x**2 / n, square_y - sum_y**2 / n
    usable = (days >= least_days) & (square_x > 0) & (square_y > 0)
    found = np.full(days.shape, -np.inf)
    sure = usable & (spread_x > 1e-6 * square_x) & (spread_y > 1e-6 * square_y)
    found[sure] = ((x @ y.T - sum_x * sum_y / n)[sure]) / np.sqrt(spread_x[sure] * spread_y[sure])
    # Sides that hardly vary over the common days: constant or not is decided on the returns themselves.
    for i, j in zip(*np.nonzero(usable & ~sure)):
        both = (in_a[i] * in_b[j]).astype(bool)
        p, q = a[i, both], b[j, both]
        if np.ptp(p) > 0 and np.ptp(q) > 0:
            p, q = p - p.mean(), q - q.mean()
            found[i, j] = p @ q / math.sqrt((p @ p) * (q @ q))
    return days.astype(int), found


def _returns_by_day(days: pa.ListArray, returns: pa.ListArray, calendar: np.ndarray) -> np.ndarray:
    """One row for each ticker and one column for each day of the calendar; NaN where there is no return."""
    table = np.full((len(days), len(calendar)), np.nan)
    rows = np.repeat(np.arange(len(days)), np.diff(days.offsets.to_numpy()))
    table[rows, np.searchsorted(calendar, days.flatten().to_numpy())] = returns.flatten().to_numpy()
    return table


def _best(left: list[str], right: list[str], days: np.ndarray, found: np.ndarray, peers: int) -> Iterator[tuple]:
    for i, ticker in enumerate(left):
        for j in np.argsort(-found[i], kind="stable")[:peers]:
            if found[i, j] > -np.inf:
                yield ticker, right[j], days[i, j], found[i, j]


def closest_peers(
    gold_market: DataFrame, materialize: Callable[[DataFrame], DataFrame], peers: int = 10, least_days: int = 60
) -> DataFrame:
    """The ``peers`` tickers with the greatest correlation of daily returns, for every ticker.

    All tickers are compared.  They are dealt to blocks, and each pair of
    blocks is one matrix product.  ``materialize`` stores the histories, and
    each task reads some blocks of either side from there, so that no return
    is shuffled to meet another.  A block pair passes on only the best of each
    of its tickers.
    """
    last = F.max_by("daily_return", "date")
    returns = gold_market.groupBy("ticker", F.unix_date(F.col("date").cast("date")).alias("day")).agg(last.alias("value"))
    history = F.sort_array(F.collect_list(F.struct("day", "value")))
    histories = materialize(
        returns.where("value IS NOT NULL")
        .groupBy("ticker")
        .agg(history.alias("history"))
        .select("ticker", F.col("history.day").alias("days"), F.col("history.value").alias("returns"))
    )
    blocks = max(1, math.ceil(histories.count() / BLOCK))
    stored = materialize(
        histories.withColumn("block", F.pmod(F.xxhash64("ticker"), F.lit(blocks)))
        .repartition(blocks, "block")
        .groupBy("block")
        .agg(F.sort_array(F.collect_list(F.struct("ticker", "days", "returns"))).alias("rows"))
        .select("block", F.col("rows.ticker").alias("tickers"), F.col("rows.days").alias("days"), F.col("rows.returns").alias("returns"))
    )
    low, high = (stored.select([F.col(c).alias(f"{side}_{c}") for c in stored.columns]) for side in ("low", "high"))
    meetings = low.join(high.hint("shuffle_replicate_nl"), F.col("low_block") <= F.col("high_block"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                same = row["low_block"] == row["high_block"]
                calendar = np.unique(np.concatenate([row[f"{side}_days"].values.flatten().to_numpy() for side in ("low", "high")]))
                left, right = row["low_tickers"].as_py(), row["high_tickers"].as_py()
                a = _returns_by_day(row["low_days"].values, row["low_returns"].values, calendar)
                b = a if same else _returns_by_day(row["high_days"].values, row["high_returns"].values, calendar)
                common, found = correlations(a, b, least_days)
                if same:
                    # One value for both sides of a pair, and none for a ticker with itself.
                    found = np.where(np.tri(len(a), dtype=bool), found.T, found)
                    np.fill_diagonal(found, -np.inf)
                rows = list(_best(left, right, common, found, peers))
                if not same:
                    rows += _best(right, left, common.T, found.T, peers)
                names = ("ticker", "peer", "common_days", "correlation")
                types = (pa.string(), pa.string(), pa.int64(), pa.float64())
                columns = zip(*rows) if rows else [()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    pairs = meetings.mapInArrow(compare, PAIRS)
    closest = Window.partitionBy("ticker").orderBy(F.desc("correlation"), "peer")
    ranked = pairs.withColumn("position", F.row_number().over(closest)).where(F.col("position") <= peers)
    return ranked.select("ticker", "position", "peer", "common_days", "correlation")
