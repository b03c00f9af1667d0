"""Daily price signals: sector indexes and moving averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.cleaning import clean_prices, priced_listings


def sector_index(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Daily index of each known sector, chained from its tickers' mean returns.

    A ticker's return is its close over its previous one, however long ago.  The
    index starts at 100 and skips days without a return, so a ticker that enters
    or leaves doesn't move it.  Windows hold one row per trading day: of a
    ticker first, of a sector after the tickers have been averaged.
    """
    by_ticker = Window.partitionBy("ticker").orderBy("date")
    returns = (priced_listings(prices, listings).where("close > 0")
               .withColumn("ret", F.col("close") / F.lag("close").over(by_ticker) - 1))
    daily = returns.groupBy("sector", "date").agg(F.count("ret").alias("n_returns"), F.avg("ret").alias("mean_return"))
    so_far = Window.partitionBy("sector").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    growth = F.product(1 + F.coalesce("mean_return", F.lit(0.0))).over(so_far)
    return daily.select("sector", "date", "n_returns", "mean_return", (100 * growth).alias("index_value"))


def moving_average_crossovers(prices: DataFrame, short: int = 50, long: int = 200,
                              tolerance: float = 0.000001) -> DataFrame:
    """Days on which a ticker's short mean close crosses its long one.

    Means cover the ticker's latest rows and start at its ``long``-th; means within
    ``tolerance`` of each other leave the state as it was.  'golden' is a change
    from below to above, 'death' the other way; the first state is no change.
    """
    in_order = Window.partitionBy("ticker").orderBy("date")
    means = (clean_prices(prices).select("ticker", "date", "close")
             .withColumn("row", F.row_number().over(in_order))
             .withColumn("short_avg", F.avg("close").over(in_order.rowsBetween(1 - short, 0)))
             .withColumn("long_avg", F.avg("close").over(in_order.rowsBetween(1 - long, 0))))
    gap = F.col("short_avg") - F.col("long_avg")
    states = (means.where((F.col("row") >= long) & (F.abs(gap) > tolerance))
              .withColumn("above", gap > 0).withColumn("was_above", F.lag("above").over(in_order)))
    return (states.where("above != was_above")
            .select("ticker", "date", F.when(F.col("above"), "golden").otherwise("death").alias("signal"),
                    "short_avg", "long_avg"))


def market_breadth(prices: DataFrame, days: int = 364) -> DataFrame:
    """Per trading day, how many tickers rose, fell and left the price range of the past 52 weeks.

    A ticker counts as new high or low once its history covers the ``days`` before.
    The running sum goes over one row per trading day.
    """
    in_order = Window.partitionBy("ticker").orderBy("day")
    before = in_order.rangeBetween(-days, -1)
    moves = (clean_prices(prices).withColumn("day", F.unix_date("date"))
             .select("date", F.signum(F.col("close") - F.lag("close").over(in_order)).alias("move"),
                     (F.col("day") - F.min("day").over(in_order) >= days).alias("known"),
                     (F.col("high") > F.max("high").over(before)).alias("above"),
                     (F.col("low") < F.min("low").over(before)).alias("below")))
    return (moves.groupBy("date")
            .agg(F.count_if(F.expr("move > 0")).alias("advancing"), F.count_if(F.expr("move < 0")).alias("declining"),
                 F.count_if(F.expr("move = 0")).alias("unchanged"), F.count_if(F.expr("known and above")).alias("new_highs"),
                 F.count_if(F.expr("known and below")).alias("new_lows"))
            .withColumn("advance_line", F.sum(F.col("advancing") - F.col("declining")).over(Window.orderBy("date"))))
