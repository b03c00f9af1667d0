"""What buying and holding tickers would have earned, from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.cleaning import clean_prices
from tickwise.operators.profile import exact_quantiles, nearest_rank
from tickwise.session import checkpoint_dir


def month_prices(prices: DataFrame) -> DataFrame:
    """(ticker, month, price): the latest close above 0 of each calendar month, counted from year 0."""
    month = F.year("date") * 12 + F.month("date") - 1
    return (clean_prices(prices).where("close > 0").groupBy("ticker", month.alias("month"))
            .agg(F.max_by("close", "date").alias("price")))


def _price_after(months: int):
    """The ticker's price exactly so many months later (or earlier, if negative); NULL without one."""
    return F.max("price").over(Window.partitionBy("ticker").orderBy("month").rangeBetween(months, months))


def momentum_backtest(prices: DataFrame, lookback: int = 12, parts: int = 10) -> DataFrame:
    """Monthly returns of the past year's best risers beside those of every ticker.

    Each month buys, at the prices of the month before, the best of ``parts``
    equal parts of the tickers by their rise over the ``lookback`` months up to
    then, and so knows nothing of later prices.  A ticker that stops trading
    earns 0.  The two running values go over one row per month.
    """
    rows = month_prices(prices).select(
        "ticker", (F.col("month") + 1).alias("month"),
        F.round(F.col("price") / _price_after(-lookback) - 1, 6).alias("score"),
        F.coalesce(_price_after(1) / F.col("price") - 1, F.lit(0.0)).alias("earned"))
    of_month = Window.partitionBy("month")
    place = F.row_number().over(of_month.orderBy(F.desc_nulls_last("score"), "ticker"))
    picks = F.ceil(F.count("score").over(of_month) / parts)
    candidate = F.col("score").isNotNull()
    months = (rows.withColumn("picked", candidate & (place <= picks)).groupBy("month")
              .agg(F.count("score").alias("candidates"), F.count_if("picked").alias("picks"),
                   F.avg(F.when(F.col("picked"), F.col("earned"))).alias("picks_return"),
                   F.avg(F.when(candidate, F.col("earned"))).alias("market_return")))
    # The row after the latest month of prices is still to come.
    past = (months.withColumn("latest", F.max("month").over(Window.partitionBy()) - 1)
            .where("month <= latest and candidates > 0"))
    value = lambda earned: 100 * F.product(1 + F.col(earned)).over(Window.orderBy("month"))
    return past.select(F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("month"),
                       "candidates", "picks", "picks_return", "market_return",
                       value("picks_return").alias("picks_value"), value("market_return").alias("market_value"))


def holding_period_odds(prices: DataFrame, years: tuple[int, ...] = (1, 3, 5, 10, 20)) -> DataFrame:
    """How often and how badly holding a ticker for so many ``years`` lost money, over all starting months.

    Percentiles are changes that occurred: the smallest that a share of all
    holdings does not exceed.
    """
    later = F.array(*(F.struct(F.lit(y).alias("years"), _price_after(12 * y).alias("later")) for y in years))
    checkpoint_dir(prices.sparkSession)
    held = (month_prices(prices).select("ticker", "price", later.alias("later"))
            .select("ticker", "price", F.inline("later")).where("later is not null")
            .select("ticker", "years", (F.col("later") / F.col("price") - 1).alias("value"),
                    (F.col("later") < F.col("price")).alias("lost")).checkpoint())
    totals = (held.groupBy("years", "ticker")
              .agg(F.count("*").alias("n"), F.count_if("lost").alias("lost"), F.min("value").alias("low"),
                   F.max("value").alias("high"))
              .groupBy("years")
              .agg(F.sum("n").alias("holdings"), F.count("*").alias("tickers"),
                   (F.sum("lost") / F.sum("n")).alias("loss_share"), F.min("low").alias("worst"), F.max("high").alias("best")))
    at = lambda q: F.max(F.when(F.col("q") == q, F.col("value")))
    quantiles = (exact_quantiles(held.select("years", "value"), "years", [0.1, 0.5, 0.9], place=nearest_rank)
                 .groupBy("years").agg(at(0.1).alias("p10"), at(0.5).alias("p50"), at(0.9).alias("p90")))
    return totals.join(quantiles, "years").select("years", "holdings", "tickers", "loss_share", "worst", "p10", "p50",
                                                  "p90", "best")
