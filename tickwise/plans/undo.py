"""Deliveries that can be taken back out of the stored price history.

The delivered lines are kept, so all that a later undo lacks is what the
history held before any delivery.  ``deliver`` stores that for every
ticker-day that a delivery touches first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.columns import year_of
from tickwise.operators.cleaning import clean_prices
from tickwise.operators.ingest import parse_price_lines
from tickwise.operators.merge import delivered_rows
from tickwise.plans.refresh import merge_into_history, replace_in_history
from tickwise.schemas import BAR_VALUES, PRICE_COLUMNS
from tickwise.sources.sinks import finish_stopped_merges, path_exists

KEY = ["ticker", "date"]


def _touched_years(spark: SparkSession, history: str, keys: DataFrame) -> DataFrame:
    """The history in the years of ``keys``, once merges that were stopped are complete."""
    finish_stopped_merges(spark, history, "year")
    years = [r[0] for r in keys.select(year_of("date")).distinct().collect()]
    return spark.read.parquet(history).where(F.col("year").isin(years))


def deliver(spark: SparkSession, history: str, replaced: str, lines: DataFrame) -> None:
    """Take all delivered ``lines`` into ``history`` in place; of a ticker-day's bars the greatest file's wins.

    ``replaced`` gains, for each ticker-day that no delivery touched before, the
    bar that it had in the history, or none.  It is written before the merge,
    and a repeated call adds nothing, so a stopped delivery is simply repeated.
    """
    bars = delivered_rows(parse_price_lines(lines))
    fresh = bars.select(*KEY)
    if path_exists(spark, replaced):
        fresh = fresh.join(spark.read.parquet(replaced), KEY, "left_anti")
    before = clean_prices(_touched_years(spark, history, bars)).withColumn("held", F.lit(True))
    (fresh.join(before, KEY, "left").withColumn("held", F.coalesce("held", F.lit(False)))
     .write.mode("append").parquet(replaced))
    merge_into_history(spark, history, bars)


def undone_bars(lines: DataFrame, replaced: DataFrame, files: list[str]) -> DataFrame:
    """Every ticker-day whose bar comes from ``files``: that bar (``bad``) and the one due without them (``good``)."""
    bar, order = F.struct(*BAR_VALUES), F.struct("file", "line_no")
    taken = F.col("file").isin(files)
    versions = (parse_price_lines(lines).groupBy(*KEY)
                .agg(F.max_by("file", order).alias("file"), F.max_by(bar, order).alias("bad"),
                     F.max_by(bar, F.when(~taken, order)).alias("other")).where(taken))
    stored = replaced.where("held").select(*KEY, bar.alias("stored"))
    return versions.join(stored, KEY, "left").select(*KEY, "bad", F.coalesce("other", "stored").alias("good"))


def undo_delivery(spark: SparkSession, history: str, replaced: str, lines: DataFrame, files: list[str],
                  out: str) -> DataFrame:
    """Take ``files`` back out of ``history`` as if they had never arrived, and list every bar this changes.

    ``lines`` are all lines ever delivered, those of ``files`` included, and
    ``replaced`` is what ``deliver`` kept.  A bar gives way to that of the next
    greatest file, else to the one from before all deliveries, else it goes.  The
    list is stored at ``out``.  Repeating the call, also after a stop, changes
    nothing more; ``deliver`` with all lines brings the bars back.
    """
    undone_bars(lines, spark.read.parquet(replaced), files).write.mode("overwrite").parquet(out)
    undone = spark.read.parquet(out)
    replace_in_history(spark, history, undone.select(*KEY, "good.*", F.col("good").isNotNull().alias("held")))
    return undone.select(*KEY, F.when(F.col("good").isNull(), "removed").otherwise("restored").alias("outcome"),
                         F.col("bad.close").alias("bad_close"), F.col("good.close").alias("close"),
                         F.col("bad.volume").alias("bad_volume"), F.col("good.volume").alias("volume"))
