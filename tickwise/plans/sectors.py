"""Sector, exchange and industry reports over prices joined to listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import change, known_label, year_of
from tickwise.operators.cleaning import (
    clean_prices, distinct_listings, priced_listings,
)
from tickwise.operators.endpoints import (
    avg_daily_close, daily_group_close, group_trend, group_year_endpoints,
    ticker_year_endpoints,
)


def _joined(prices: DataFrame, listings: DataFrame, label: str, known_only: bool,
            start: int | None, end: int | None) -> DataFrame:
    """Clean prices joined to one listing label (sector, industry, exchange)."""
    dim = distinct_listings(listings)
    if known_only:
        dim = dim.where(known_label(label))
    p = clean_prices(prices, start, end).select("ticker", "date", "close", "volume")
    return p.join(dim.select("ticker", label), "ticker")


def sector_trend(prices: DataFrame, listings: DataFrame, start: int = 2004,
                 end: int = 2018, percent: bool = True, digits: int | None = 2) -> DataFrame:
    """Per known sector and year in range: total volume, percent change of
    summed first/last closes (2 places, half away from zero) and the mean
    of the sector's summed daily close.

    ``percent=False, digits=None`` gives the unrounded fraction instead.
    """
    rows = _joined(prices, listings, "sector", True, start, end)
    return group_trend(rows, "sector", digits, percent)


def exchange_year_trend(prices: DataFrame, listings: DataFrame, start: int = 2004,
                        end: int = 2018) -> DataFrame:
    """As ``sector_trend`` grouped by exchange; unknown sectors are kept."""
    rows = _joined(prices, listings, "exchange", False, start, end)
    return group_trend(rows, "exchange", 2)


def industry_trend(prices: DataFrame, listings: DataFrame, start: int = 2004,
                   end: int = 2018) -> DataFrame:
    """As ``sector_trend`` grouped by known industry, whatever the sector."""
    rows = _joined(prices, listings, "industry", True, start, end)
    return group_trend(rows, "industry", 2)


def sector_year_volume(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Per (sector, year): total volume (0 when all NULL) and price rows."""
    rows = priced_listings(prices, listings).withColumn("year", year_of("date"))
    return (rows.groupBy("sector", "year")
            .agg(F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("total_volume"),
                 F.count(F.lit(1)).alias("rows")))


def sector_year_endpoints(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Per (sector, year): sums of tickers' own first and last closes."""
    rows = priced_listings(prices, listings)
    return group_year_endpoints(ticker_year_endpoints(rows, ["ticker", "sector"]), "sector")


def sector_daily_close(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Per (sector, date): summed close and number of tickers."""
    return daily_group_close(priced_listings(prices, listings), "sector")


def sector_year_avg_daily_close(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Per (sector, year): mean of the summed daily close and its dates."""
    return avg_daily_close(sector_daily_close(prices, listings), "sector")


def sector_year_ticker_count(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Exact distinct tickers per (sector, year).

    Deduplicated per (sector, year, ticker) map-side first, so the shuffle
    carries one row per ticker-year, not per price row.
    """
    rows = priced_listings(prices, listings).withColumn("year", year_of("date"))
    return (rows.select("sector", "year", "ticker").distinct()
            .groupBy("sector", "year").agg(F.count(F.lit(1)).alias("n_tickers")))


def sector_year_change(prices: DataFrame, listings: DataFrame, sector: str,
                       year: int) -> DataFrame:
    """Unrounded fractional change of one known sector in one year."""
    dim = (distinct_listings(listings).where(F.col("sector") == F.lit(sector))
           .where(known_label("sector")).select("ticker", "sector"))
    rows = clean_prices(prices, year, year).select("ticker", "date", "close").join(dim, "ticker")
    sums = group_year_endpoints(ticker_year_endpoints(rows, ["ticker", "sector"]), "sector")
    return sums.select("sector", "year",
                       change("sum_first_close", "sum_last_close", percent=False).alias("change"))


def sector_yearly_change(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Unrounded fractional yearly change per known sector and year."""
    rows = priced_listings(prices, listings)
    sums = group_year_endpoints(ticker_year_endpoints(rows, ["ticker", "sector"]), "sector")
    return sums.select("sector", "year",
                       change("sum_first_close", "sum_last_close", percent=False).alias("change"))


def sector_drawdown(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Per known sector and year: the worst fall of the summed daily close
    from its running peak within the year.

    max_drawdown = min over the year's dates of sum_close / running peak - 1
    (0 when the series never falls; NULL if the peak is 0).  trough_date is
    the date of that minimum (earliest on ties) and peak_date the date of
    the running peak at that moment (latest on ties).  Windows run per
    (sector, year), so each holds at most one row per trading day.
    """
    from pyspark.sql import Window
    daily = sector_daily_close(prices, listings).withColumn("year", year_of("date"))
    w = (Window.partitionBy("sector", "year").orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    peak = F.max(F.struct(F.col("sum_close").alias("v"), F.col("date").alias("d"))).over(w)
    dd = (daily.withColumn("_peak", peak)
          .withColumn("_dd", F.try_divide(F.col("sum_close"), F.col("_peak.v")) - F.lit(1.0)))
    worst = dd.groupBy("sector", "year").agg(
        F.min(F.struct(F.col("_dd").alias("dd"), F.col("date").alias("trough"),
                       F.col("_peak.d").alias("peak"))).alias("_w"))
    return worst.select("sector", "year", F.col("_w.dd").alias("max_drawdown"),
                        F.col("_w.peak").alias("peak_date"),
                        F.col("_w.trough").alias("trough_date"))


def sector_rotation(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Per year, each known sector's rank by yearly change and its move.

    rank is 1 for the sector whose summed closes rose most that year (ties
    share a rank, NULL changes rank last); rank_change is last year's rank
    minus this year's (positive = climbed), NULL when the sector had no row
    the calendar year before.  The windows run per year (one row per
    sector) and per sector (one row per year).
    """
    from pyspark.sql import Window
    changes = sector_yearly_change(prices, listings)
    by_year = Window.partitionBy("year").orderBy(F.col("change").desc_nulls_last())
    ranked = changes.withColumn("rank", F.rank().over(by_year).cast("int"))
    by_sector = Window.partitionBy("sector").orderBy("year")
    prev_year = F.lag("year").over(by_sector)
    prev_rank = F.lag("rank").over(by_sector)
    return ranked.select(
        "sector", "year", "change", "rank",
        F.when(prev_year == F.col("year") - 1, prev_rank - F.col("rank")).cast("int")
        .alias("rank_change"))


def exchange_listing_flows(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Per exchange and year: tickers active, tickers whose first stored bar
    falls in the year (new listings) and tickers whose last stored bar does
    (delistings; NULL in the table's final year, which is still open).

    Only dates matter, so the prices shrink to distinct (ticker, year)
    pairs; a per-ticker window (one row per year) marks first and last
    years, and the table's final year is a scalar subquery.
    """
    from pyspark.sql import Window
    ty = prices.select("ticker", year_of("date").alias("year")).where(
        F.col("year").isNotNull()).distinct()
    w = Window.partitionBy("ticker")
    flagged = (ty.withColumn("_first", F.col("year") == F.min("year").over(w))
               .withColumn("_last", F.col("year") == F.max("year").over(w)))
    final_year = ty.agg(F.max("year")).scalar()
    dim = distinct_listings(listings).select("ticker", "exchange")
    return (flagged.join(dim, "ticker").groupBy("exchange", "year")
            .agg(F.count(F.lit(1)).alias("active"),
                 F.count_if("_first").alias("first_bars"),
                 F.count_if("_last").alias("_last_bars"))
            .select("exchange", "year", "active", "first_bars",
                    F.when(F.col("year") < final_year, F.col("_last_bars")).alias("last_bars")))
