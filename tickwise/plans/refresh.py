"""Deliveries taken into the stored history, and the published figures they change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.columns import year_of
from tickwise.operators.cleaning import clean_prices, known_sector_listings
from tickwise.operators.ingest import parse_price_lines, rejected_price_lines
from tickwise.operators.merge import delivered_rows
from tickwise.plans.figures import group_years, note_touched, stored_ticker_years
from tickwise.schemas import PRICE_COLUMNS, PRICES
from tickwise.sources.reports import write_tsv
from tickwise.sources.sinks import rewrite_partitions


def merge_into_history(spark: SparkSession, history: str, bars: DataFrame) -> None:
    """Upsert ``bars`` into the year-partitioned price table at ``history``, in place.

    Only the year folders that ``bars`` touches are read and replaced.  The merged
    rows are stored in full before the first folder is replaced, under a name
    that depends on ``bars``: after a stop, the same call finishes the job, and
    so does the next merge of other bars before its own.  Bars merged again win
    over those merged since.
    """
    replace_in_history(spark, history, bars.select(*PRICE_COLUMNS, F.lit(True).alias("held")))


def replace_in_history(spark: SparkSession, history: str, bars: DataFrame) -> None:
    """Like ``merge_into_history``, but the ticker-days of ``bars`` that are not ``held`` lose their bar."""
    content = bars.agg(F.sum(F.xxhash64(*PRICE_COLUMNS, "held").cast("decimal(38,0)"))).first()[0]
    if content is None:
        return
    note_touched(bars, history)

    def merge(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
        new = batch.where("held").select(*PRICE_COLUMNS)
        if existing is not None:
            new = clean_prices(existing).join(batch, ["ticker", "date"], "left_anti").unionByName(new)
        return new.withColumn("year", year_of("date"))

    rewrite_partitions(spark, history, bars.withColumn("year", year_of("date")), "year", merge, epoch_id=int(content))
    lost = bars.where("not held").select("ticker", "date")
    if lost.isEmpty():
        return
    # A year without any bar left has no merged rows that could replace its folder.
    for row in spark.read.parquet(history).join(lost, ["ticker", "date"], "left_semi").select("year").distinct().collect():
        spark.createDataFrame([], PRICES).write.mode("overwrite").parquet(f"{history.rstrip('/')}/year={row[0]}")


def refresh_sector_report(spark: SparkSession, history: str, lines: DataFrame, listings: DataFrame, out: str,
                          start: int = 2004, end: int = 2018) -> DataFrame:
    """Take delivered lines into ``history`` and return every sector figure they touch, before and after.

    ``out`` receives the rejected lines (``quarantine``), the delivered bars
    (``delivery``) and the new report as tab-separated text (``report``).  The
    lines are parsed once for the merge.  Both reports add up stored yearly figures
    of the tickers, of which only those that the delivery touches are computed anew.
    When a stopped call is repeated, "before" is the history as the stop left it.
    """
    rejected_price_lines(lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    (delivered_rows(parse_price_lines(lines)).select(*PRICE_COLUMNS)
     .write.mode("overwrite").parquet(f"{out}/delivery"))
    bars = spark.read.parquet(f"{out}/delivery")

    def stored_report(name: str) -> DataFrame:
        years = stored_ticker_years(spark, history).where(F.col("year").between(start, end))
        report = group_years(years.join(known_sector_listings(listings), "ticker"), "sector")
        report.write.mode("overwrite").parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    old = stored_report("before")
    merge_into_history(spark, history, bars)
    new = stored_report("after")
    write_tsv(new, f"{out}/report")

    touched = (bars.withColumn("year", year_of("date")).where(F.col("year").between(start, end))
               .join(known_sector_listings(listings), "ticker")
               .groupBy("sector", "year").agg(F.count("*").alias("delivered")))

    def figures(report: DataFrame, age: str) -> DataFrame:
        return report.select("sector", "year", F.col("total_volume").alias(f"{age}_volume"),
                             F.col("pct_change").alias(f"{age}_pct_change"),
                             F.col("avg_daily_close").alias(f"{age}_avg_daily_close"))

    return (touched.join(figures(old, "old"), ["sector", "year"], "left")
            .join(figures(new, "new"), ["sector", "year"], "left")
            .select("sector", "year", "delivered", "old_volume", "new_volume", "old_pct_change", "new_pct_change",
                    "old_avg_daily_close", "new_avg_daily_close"))
