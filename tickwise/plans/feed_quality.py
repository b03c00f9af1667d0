"""What traded by the hour, how late the live feed is, and what was known when a day ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import utc_date, utc_hour

# Ranks of the reported delays are off by at most n / DELAY_ACCURACY.
DELAY_ACCURACY = 5000


def first_arrivals(updates: DataFrame, columns: list[str]) -> DataFrame:
    """Each update once, as it first arrived: update_id, received_at and ``columns``."""
    first = F.min_by(F.struct("received_at", *columns), "received_at")
    return updates.groupBy("update_id").agg(first.alias("first")).select("update_id", "first.*")


def bars_known_at_close(updates: DataFrame) -> DataFrame:
    """Each ticker-day's bar as known at the midnight (UTC) that ends it, beside its final bar.

    Both come from one aggregation over the updates; the known bar only looks at
    those that had arrived by then and is NULL when none had.
    """
    day_end = (F.unix_date("date").cast("bigint") + 1) * 86_400_000_000
    in_time = F.unix_micros("received_at") < day_end
    bar, order = F.struct("close", "volume"), F.struct("published_at", "update_id")
    bars = (first_arrivals(updates, ["ticker", "date", "published_at", "close", "volume"])
            .groupBy("ticker", "date")
            .agg(F.max_by(bar, order).alias("final"), F.max_by(bar, F.when(in_time, order)).alias("known")))
    same = (F.col("known.close").eqNullSafe(F.col("final.close"))
            & F.col("known.volume").eqNullSafe(F.col("final.volume")))
    return bars.select("ticker", "date", F.col("known.close").alias("known_close"), F.col("final.close").alias("final_close"),
                       F.col("known.volume").alias("known_volume"), F.col("final.volume").alias("final_volume"),
                       (~same).alias("revised"))


def feed_publisher_lag(updates: DataFrame, publishers: DataFrame) -> DataFrame:
    """Seconds from publication to first arrival, per publisher and UTC hour of publication.

    Percentiles are delays that occur, from sketches merged across tasks.
    Updates without a publisher are left out.
    """
    published = F.unix_micros("published_at")
    delay = (F.unix_micros("received_at") - published) / F.lit(1e6)
    delays = (first_arrivals(updates, ["published_at"])
              .join(publishers.select("update_id", "publisher").where("publisher is not null").distinct(), "update_id")
              .select("publisher", utc_hour("published_at").alias("hour"),
                      delay.alias("delay")))
    return (delays.groupBy("publisher", "hour")
            .agg(F.count("*").alias("updates"), F.min("delay").alias("min_delay"), F.avg("delay").alias("mean_delay"),
                 F.percentile_approx("delay", [0.5, 0.9, 0.99], DELAY_ACCURACY).alias("q"), F.max("delay").alias("max_delay"))
            .select("publisher", "hour", "updates", "min_delay", "mean_delay", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"), "max_delay"))


def feed_hourly_bars(updates: DataFrame) -> DataFrame:
    """Hourly bars from the feed's running daily totals, by UTC hour of publication.

    An update's own high and low cover its whole day, so the hour's prices are
    the closes published in it.  Its volume is what the running total grew by,
    less than 0 where the feed took volume back.  Corrections published after the
    day are left out.
    """
    order = F.struct("published_at", "update_id")
    hours = (first_arrivals(updates, ["ticker", "date", "published_at", "close", "volume"])
             .where(utc_date("published_at") == F.col("date"))
             .groupBy("ticker", "date", utc_hour("published_at").alias("hour"))
             .agg(F.min_by("close", order).alias("open"), F.max("close").alias("high"), F.min("close").alias("low"),
                  F.max_by("close", order).alias("close"), F.count("*").alias("updates"),
                  F.max_by("volume", F.when(F.col("volume").isNotNull(), order)).alias("total")))
    in_order = Window.partitionBy("ticker", "date").orderBy("hour")
    upto = lambda last: F.coalesce(F.last("total", ignorenulls=True).over(
        in_order.rowsBetween(Window.unboundedPreceding, last)), F.lit(0))
    return hours.select("ticker", "date", "hour", "open", "high", "low", "close",
                        (upto(0) - upto(-1)).alias("volume"), "updates")
