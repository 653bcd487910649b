"""Returns over the gold market table: monthly and real ones, growth of one unit, momentum and a backtest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.schemas import EXCHANGE_RATE, INFLATION, POLICY_RATE


def _month() -> Column:
    return F.trunc(F.col("date").cast("date"), "month").alias("month")


def _beyond(nominal: str, rate: str) -> Column:
    """What is left of a return after a rate; null when a part is missing or the rate is -100 %."""
    return F.try_divide(1 + F.col(nominal), 1 + F.col(rate)) - 1


def month_closes(gold_market: DataFrame) -> DataFrame:
    """The last close of every ticker and calendar month."""
    return gold_market.groupBy("ticker", _month()).agg(F.max_by("close", "date").alias("last_close"))


def monthly_real_returns(gold_market: DataFrame, stg_macro: DataFrame) -> DataFrame:
    """Each ticker's monthly return against the compounded policy rate and inflation.

    A month's return needs a close in the calendar month just before.  Macro
    values are percentages for each observation.
    """
    by_month = Window.partitionBy("ticker").orderBy("month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    nominal = F.when(follows, F.col("last_close") / F.lag("last_close").over(by_month) - 1)

    def compounded(series: str) -> Column:
        return F.product(F.when(F.col("series") == series, 1 + F.col("value") / 100)) - 1

    rates = (
        stg_macro.where(F.col("series").isin(POLICY_RATE, INFLATION))
        .groupBy(_month())
        .agg(compounded(POLICY_RATE).alias("selic_return"), compounded(INFLATION).alias("inflation"))
    )
    return (
        month_closes(gold_market)
        .withColumn("nominal_return", nominal)
        .join(rates, "month", "left")
        .select(
            "ticker",
            "month",
            "last_close",
            "nominal_return",
            "selic_return",
            "inflation",
            _beyond("nominal_return", "selic_return").alias("excess_return"),
            _beyond("nominal_return", "inflation").alias("real_return"),
        )
    )


# Rows before the long average covers its whole frame.
LONG_AVERAGE_ROWS = 30
# Relative margin under which two averages count as equal.
EQUAL_WITHIN = 1e-9


def crossover_trades(gold_market: DataFrame) -> DataFrame:
    """Trades from the 7-row average rising above the 30-row one until it no longer is.

    A ticker that is above at its first full average enters at its next
    crossing.  Open trades have no exit.  All steps share the partitioning by
    ticker.
    """
    in_order = Window.partitionBy("ticker").orderBy("date")
    crossings = (
        gold_market.select("ticker", "date", "close", "sma_7", "sma_30", F.row_number().over(in_order).alias("row"))
        .where(F.col("row") >= LONG_AVERAGE_ROWS)
        .withColumn("above", F.col("sma_7") > F.col("sma_30") * (1 + EQUAL_WITHIN))
        .withColumn("was_above", F.lag("above").over(in_order))
        .where(F.col("above") != F.col("was_above"))
    )
    trades = crossings.select(
        "ticker",
        "above",
        F.col("date").alias("entry_date"),
        F.col("close").alias("entry_close"),
        F.lead("date").over(in_order).alias("exit_date"),
        F.lead("close").over(in_order).alias("exit_close"),
        (F.lead("row").over(in_order) - F.col("row")).cast("bigint").alias("rows_held"),
    )
    return trades.where("above").drop("above").withColumn("trade_return", F.col("exit_close") / F.col("entry_close") - 1)


def _month_number(date: str) -> Column:
    return F.year(date) * 12 + F.month(date)


def momentum_deciles(gold_market: DataFrame) -> DataFrame:
    """Mean return in the next month of tickers grouped by their return over the past year.

    A ticker takes part in a month if it also has a close twelve months before
    and one month after.  The ranking of a month sorts one row per ticker.
    """
    by_month = Window.partitionBy("ticker").orderBy("number")

    def close_at(months: int) -> Column:
        return F.max("last_close").over(by_month.rangeBetween(months, months))

    ranked = Window.partitionBy("month").orderBy("past_return", "ticker")
    position = F.row_number().over(ranked) - 1
    return (
        month_closes(gold_market)
        .withColumn("number", _month_number("month"))
        .select(
            "ticker",
            "month",
            (F.col("last_close") / close_at(-12) - 1).alias("past_return"),
            (close_at(1) / F.col("last_close") - 1).alias("next_return"),
        )
        .where("past_return IS NOT NULL AND next_return IS NOT NULL")
        .withColumn("decile", (F.floor(10 * position / F.count("*").over(Window.partitionBy("month"))) + 1).cast("int"))
        .groupBy("month", "decile")
        .agg(
            F.count("*").alias("tickers"),
            F.avg("past_return").alias("past_return"),
            F.avg("next_return").alias("next_return"),
        )
    )


def growth_comparison(gold_market: DataFrame, macro: DataFrame) -> DataFrame:
    """What one unit became, day by day, in the basket, at the policy rate, with inflation and in dollars.

    ``macro`` has ``series, date, value``.  Everything counts from the first
    day of the gold table.  Rates of a day or month take effect on the next
    one.  The windows run over one row per day and observation, which the
    calendar bounds.
    """
    basket = gold_market.groupBy(F.col("date").cast("date").alias("day")).agg(F.avg("daily_return").alias("basket"))
    start = F.min(F.when(F.col("traded"), F.col("day"))).over(Window.partitionBy())
    rows = basket.select("day", F.lit(True).alias("traded"), "basket").unionByName(
        macro.where(F.col("series").isin(POLICY_RATE, INFLATION, EXCHANGE_RATE)).select(
            F.col("date").cast("date").alias("day"), F.lit(False).alias("traded"), "series", "value"
        ),
        allowMissingColumns=True,
    )
    rows = rows.withColumn("start", start).withColumn("number", F.unix_date("day")).withColumn("month", _month_number("day"))
    by_day, by_month = Window.orderBy("number"), Window.orderBy("month")
    first, before, now = Window.unboundedPreceding, -1, Window.currentRow

    def factor(series: str, since: Column) -> Column:
        return F.when((F.col("series") == series) & since, 1 + F.col("value") / 100)

    in_force = F.col("day") >= F.col("start")
    dollar = F.when((F.col("series") == EXCHANGE_RATE) & in_force & (F.col("value") > 0), F.col("value"))
    until_now = by_day.rangeBetween(first, now)
    grown = {
        "basket": F.product(1 + F.col("basket")).over(until_now),
        "policy_rate": F.product(factor(POLICY_RATE, in_force)).over(by_day.rangeBetween(first, before)),
        "inflation": F.product(factor(INFLATION, F.col("month") >= _month_number("start"))).over(
            by_month.rangeBetween(first, before)
        ),
    }
    return rows.select(
        "day",
        "traded",
        *(F.coalesce(value, F.lit(1.0)).alias(name) for name, value in grown.items()),
        (F.last(dollar, ignorenulls=True).over(until_now) / F.first(dollar, ignorenulls=True).over(until_now)).alias("dollar"),
    ).where("traded").drop("traded")
