"""Exact activity totals that roll up: years to decades, classes to the market.

Distinct counts don't add up, but sets do.  Tickers, companies and days are
numbered, and every year and group gets bitmaps of the numbers it holds.  Any
longer period is the union of its years' bitmaps, so prices are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import known_label, year_of
from tickwise.operators.cleaning import clean_prices, distinct_listings
from tickwise.session import checkpoint_dir

GROUP = ["year", "level", "label"]
COUNTED = ("tickers", "companies", "days")


def numbered(values: DataFrame, column: str, name: str) -> DataFrame:
    """Each different value of ``column`` with a number of its own: runs of neighbouring numbers, so bitmaps stay small."""
    return values.select(column).distinct().withColumn(name, F.monotonically_increasing_id()).checkpoint()


def by_level(rows: DataFrame) -> DataFrame:
    """``rows`` once for the market and for each exchange, known sector and known industry they belong to."""
    at = lambda level, label: F.struct(F.lit(level).alias("level"), label.alias("label"))
    levels = F.array(at("market", F.lit("ALL")), at("exchange", F.col("exchange")),
                     F.when(known_label("sector"), at("sector", F.col("sector"))),
                     F.when(known_label("industry"), at("industry", F.col("industry"))))
    return rows.withColumn("_at", F.explode(F.array_compact(levels))).select("*", "_at.*").drop("_at")


def yearly_sets(prices: DataFrame, listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(year, level, label, counted, bucket, bits) with the members of each year and group, and
    (year, level, label, volume)."""
    checkpoint_dir(prices.sparkSession)
    listed = distinct_listings(listings)
    listed = (listed.join(numbered(listed, "ticker", "ticker_no"), "ticker")
              .join(numbered(listed, "name", "name_no"), "name").drop("name"))
    bars = (clean_prices(prices).select("ticker", "date", "volume").join(listed, "ticker")
            .withColumn("year", year_of("date")))
    # One pass: a row per ticker and year, with its volume, and a row per trading day of each class.
    classes = ["year", "exchange", "sector", "industry"]
    found = bars.groupingSets([[*classes, "ticker_no", "name_no"], [*classes, "date"]], *classes, "ticker_no",
                              "name_no", "date").agg(F.sum("volume").alias("volume"), F.grouping("date").alias("by_ticker"))
    found = by_level(found.checkpoint())
    members = F.when(F.col("by_ticker") == 1, F.array(
        F.struct(F.lit("tickers").alias("counted"), F.col("ticker_no").alias("no")),
        F.struct(F.lit("companies").alias("counted"), F.col("name_no").alias("no")))).otherwise(F.array(
            F.struct(F.lit("days").alias("counted"), F.unix_date("date").cast("long").alias("no"))))
    sets = (found.select(*GROUP, F.inline(members))
            .groupBy(*GROUP, "counted", F.bitmap_bucket_number("no").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("no")).alias("bits")))
    volumes = found.where("by_ticker = 1").groupBy(*GROUP).agg(F.sum("volume").alias("volume"))
    return sets.checkpoint(), volumes.checkpoint()


def market_yearbook(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Distinct tickers, companies and days and the volume of the market and of each exchange, sector and industry.

    ``period`` is a year, a decade or all time, starting in ``start_year``.
    Prices of tickers without a listing are left out.
    """
    sets, volumes = yearly_sets(prices, listings)
    first = volumes.agg(F.min("year")).first()[0]
    starts = {"year": F.col("year"), "decade": F.col("year") - F.col("year") % 10, "all": F.lit(first).cast("int")}
    periods = F.inline(F.array(*(F.struct(F.lit(p).alias("period"), s.cast("int").alias("start_year"))
                                 for p, s in starts.items())))
    keys = ["period", "start_year", "level", "label"]
    counts = (sets.select("*", periods).groupBy(*keys, "counted", "bucket")
              .agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("n"))
              .groupBy(*keys).agg(*(F.sum(F.when(F.col("counted") == c, F.col("n"))).alias(c) for c in COUNTED)))
    volume = volumes.select("*", periods).groupBy(*keys).agg(F.coalesce(F.sum("volume"), F.lit(0)).alias("volume"))
    return counts.join(volume, keys).select(*keys, *COUNTED, "volume")
