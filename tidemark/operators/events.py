"""What happened around single days: jumps of published closes, and reactions to the policy rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.schemas import POLICY_RATE

# Rows before a close that tell a ticker's usual moves.
USUAL_ROWS = 60
# A jump exceeds this many usual moves; one is undone if less than the second number remains of it.
JUMP, UNDONE = 5, 2
# Relative margin under which a move counts as equal to its limit.
EQUAL_WITHIN = 1e-9
# Rows of a ticker in a trading week.
WEEK = 5


def suspect_prices(gold_market: DataFrame) -> DataFrame:
    """Closes that jump far beyond the median move of the 60 rows before.

    ``kind`` is 'spike' if the next close undoes the jump, 'step' if it does
    not and 'latest' if there is none yet.  The way back from a spike is not
    listed, unless it is a spike too.
    """
    in_order = Window.partitionBy("ticker").orderBy("date")
    usual = in_order.rowsBetween(-USUAL_ROWS, -1)
    move = F.abs("daily_return")
    limit = F.col("typical_move") * (1 + EQUAL_WITHIN)
    remains = F.abs(F.col("next_close") / F.col("previous_close") - 1)
    kind = F.when(F.col("next_close").isNull(), "latest").when(remains > UNDONE * limit, "step").otherwise("spike")
    return (
        gold_market.select(
            "date",
            "ticker",
            "close",
            F.lag("close").over(in_order).alias("previous_close"),
            F.lead("close").over(in_order).alias("next_close"),
            "daily_return",
            F.when(F.count("daily_return").over(usual) == USUAL_ROWS, F.percentile(move, F.lit(0.5)).over(usual)).alias(
                "typical_move"
            ),
        )
        .withColumn("kind", F.when((F.col("typical_move") > 0) & (move > JUMP * limit), kind))
        .withColumn("follows", F.lag("kind").over(in_order))
        .where("kind = 'spike' OR kind IS NOT NULL AND NOT follows <=> 'spike'")
        .drop("follows")
    )


def rate_change_reaction(gold_market: DataFrame, macro: DataFrame, tickers: DataFrame) -> DataFrame:
    """Mean return of each sector's tickers in the five rows before and after every change of the policy rate.

    ``macro`` has ``series, date, value``; ``tickers`` has ``ticker, sector``.
    A ticker counts once in each of its sectors.  Every row of a ticker stands
    for the days up to its next row, so changes meet prices by an equality of
    days, and no ticker meets a change that it has no row for.
    """
    rate = F.lag("value").over(Window.orderBy("date"))
    changes = (
        macro.where(F.col("series") == POLICY_RATE)
        .select(F.col("date").cast("date").alias("change_date"), rate.alias("old_rate"), F.col("value").alias("new_rate"))
        .where("old_rate != new_rate")
    )
    in_order = Window.partitionBy("ticker").orderBy("date")
    day, next_day = F.col("date").cast("date"), F.lead("date").over(in_order).cast("date")
    moves = (
        gold_market.select(
            "ticker",
            day.alias("day"),
            next_day.alias("next_day"),
            (F.col("close") / F.lag("close", WEEK).over(in_order) - 1).alias("before"),
            (F.lead("close", WEEK).over(in_order) / F.col("close") - 1).alias("after"),
        )
        .where("before IS NOT NULL AND after IS NOT NULL AND next_day > day")
        .select("ticker", "before", "after", F.explode(F.sequence(F.date_add("day", 1), "next_day")).alias("change_date"))
        .join(changes, "change_date")
    )
    overall = moves.groupBy("change_date").agg(F.avg("after").alias("overall"))
    return (
        moves.join(tickers.select("ticker", "sector").distinct(), "ticker", "left")
        .groupBy("change_date", "sector", "old_rate", "new_rate")
        .agg(F.count("*").alias("tickers"), F.avg("before").alias("return_before"), F.avg("after").alias("return_after"))
        .join(overall, "change_date")
        .withColumn("excess_after", F.col("return_after") - F.col("overall"))
        .drop("overall")
    )
