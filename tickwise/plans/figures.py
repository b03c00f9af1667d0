"""Yearly figures of every ticker, stored beside the price history and kept current.

Each merge into the history notes the (ticker, year) pairs that it touches.
The next reader computes only those anew; the rest of the history isn't read.
A group's yearly report is a sum over these rows, which are some 250 times
fewer than the bars.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.columns import change, round_half_up, year_of
from tickwise.operators.cleaning import clean_prices
from tickwise.sources.sinks import finish_stopped_merges, mark_applied, pending_copies, rewrite_partitions

# Trading days of a year are a set of 366 bits, kept in six longs.
DAY_SETS = [f"days_{i}" for i in range(6)]


def ticker_years(rows: DataFrame, *carried: str) -> DataFrame:
    """Per (ticker, year) of clean daily rows: volume, first, last and summed close, and the set of its trading days.

    ``carried`` are columns that depend on the ticker alone.
    """
    day = F.dayofyear("date") - 1
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), day % 64)
    return (rows.groupBy(*carried, "ticker", year_of("date").alias("year"))
            .agg(F.sum("volume").alias("volume"), F.min_by("close", "date").alias("first_close"),
                 F.max_by("close", "date").alias("last_close"), F.sum("close").alias("sum_close"),
                 *(F.bit_or(F.when(F.floor(day / 64) == i, bit)).alias(c) for i, c in enumerate(DAY_SETS))))


def group_years(figures: DataFrame, group: str, digits: int | None = 2, percent: bool = True) -> DataFrame:
    """Per (group, year) of ``ticker_years``: total volume, change of the summed first and last closes, and
    mean summed close of its trading days."""
    days = sum((F.coalesce(F.bit_count(F.bit_or(c)), F.lit(0)) for c in DAY_SETS), F.lit(0))
    moved = change("first", "last", percent)
    return (figures.groupBy(group, "year")
            .agg(F.sum("volume").alias("total_volume"), F.sum("first_close").alias("first"),
                 F.sum("last_close").alias("last"), (F.sum("sum_close") / days).alias("avg_daily_close"))
            .select(group, "year", "total_volume",
                    (moved if digits is None else round_half_up(moved, digits)).alias("pct_change"), "avg_daily_close"))


def note_touched(bars: DataFrame, history: str) -> None:
    """Note the (ticker, year) pairs of ``bars``, which are about to be merged into ``history``."""
    (bars.select("ticker", year_of("date").alias("year")).distinct()
     .write.parquet(f"{history.rstrip('/')}/_touched/{uuid.uuid4().hex}"))


def stored_ticker_years(spark: SparkSession, history: str) -> DataFrame:
    """``ticker_years`` of the year-partitioned price table at ``history``.

    The first call computes them all, later ones what merges have touched since;
    of the history only the touched years are read.  Notes are ticked off last,
    so a stopped call is made up for by the next one.  Rows that other means than
    merges write into the history go unnoticed.
    """
    history = history.rstrip("/")
    stored = f"{history}/_ticker_years"
    finish_stopped_merges(spark, history, "year")
    notes = pending_copies(spark, f"{history}/_touched")
    # Only a static overwrite marks the folder as complete.
    if not pending_copies(spark, history, "_ticker_years"):
        (ticker_years(clean_prices(spark.read.parquet(history))).hint("rebalance", "year")
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("year").parquet(stored))
    elif notes:
        touched = spark.read.parquet(*notes).distinct()

        def merge(existing: DataFrame, batch: DataFrame) -> DataFrame:
            years = [r[0] for r in batch.select("year").distinct().collect()]
            bars = (spark.read.parquet(history).where(F.col("year").isin(years))
                    .join(batch, ["ticker", "year"], "left_semi"))
            # A ticker that has lost all bars of a year keeps a row without figures.
            new = batch.join(ticker_years(clean_prices(bars)), ["ticker", "year"], "left")
            return existing.join(batch, ["ticker", "year"], "left_anti").unionByName(new)

        rewrite_partitions(spark, stored, touched, "year", merge, epoch_id=uuid.uuid4().int)
    for note in notes:
        mark_applied(spark, note)
    return spark.read.parquet(stored).where("sum_close is not null")
