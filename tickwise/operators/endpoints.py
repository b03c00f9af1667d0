"""Per-ticker and per-group endpoint aggregates over clean daily prices.

All aggregates here are fixed-width (min, max, min_by/max_by of primitive
columns, sums and counts), so Spark plans them as hash aggregates with a
map-side partial step: each task ships at most one row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import change, round_half_up, year_of


def ticker_year_endpoints(prices: DataFrame, keys=("ticker",)) -> DataFrame:
    """Per (keys, year): first/last trading date and the closes on them.

    ``prices`` must hold one row per (ticker, date) (see ``clean_prices``).
    ``keys`` may carry columns that are functionally dependent on ticker,
    such as a sector, so that later steps need no second join.
    """
    return (prices.withColumn("year", year_of("date"))
            .groupBy(*keys, "year")
            .agg(F.min("date").alias("first_date"),
                 F.max("date").alias("last_date"),
                 F.min_by("close", "date").alias("first_close"),
                 F.max_by("close", "date").alias("last_close")))


def group_year_endpoints(ticker_years: DataFrame, group) -> DataFrame:
    """Sums of each ticker's own first and last close per (group, year).

    Every ticker contributes on its own earliest and latest date of the
    year, so tickers listed or delisted mid-year count.
    """
    group = [group] if isinstance(group, str) else list(group)
    return (ticker_years.groupBy(*group, "year")
            .agg(F.sum("first_close").alias("sum_first_close"),
                 F.sum("last_close").alias("sum_last_close"),
                 F.count(F.lit(1)).alias("n_tickers")))


def group_yearly_change(rows: DataFrame, group, percent: bool = False,
                        digits: int | None = None) -> DataFrame:
    """Yearly change of a group's summed first and last closes.

    ``rows`` are clean daily rows (one per ticker and date) carrying the
    group columns.  The change is a ratio of sums, not a mean of returns;
    NULL when the summed first close is 0.
    """
    group = [group] if isinstance(group, str) else list(group)
    sums = group_year_endpoints(ticker_year_endpoints(rows, ["ticker", *group]), group)
    value = change("sum_first_close", "sum_last_close", percent)
    if digits is not None:
        value = round_half_up(value, digits)
    return sums.select(*group, "year", value.alias("change"))


def daily_group_close(rows: DataFrame, group) -> DataFrame:
    """Per (group, date): sum of the group's closes and its number of tickers."""
    group = [group] if isinstance(group, str) else list(group)
    return (rows.groupBy(*group, "date")
            .agg(F.sum("close").alias("sum_close"),
                 F.count(F.lit(1)).alias("n_tickers")))


def avg_daily_close(daily: DataFrame, group) -> DataFrame:
    """Per (group, year): mean over trading dates of the summed daily close."""
    group = [group] if isinstance(group, str) else list(group)
    return (daily.withColumn("year", year_of("date"))
            .groupBy(*group, "year")
            .agg(F.avg("sum_close").alias("avg_daily_close"),
                 F.count(F.lit(1)).alias("days")))


def group_year_volume(rows: DataFrame, group) -> DataFrame:
    """Per (group, year): total volume (NULLs ignored) and number of rows."""
    group = [group] if isinstance(group, str) else list(group)
    return (rows.withColumn("year", year_of("date"))
            .groupBy(*group, "year")
            .agg(F.sum("volume").alias("total_volume"),
                 F.count(F.lit(1)).alias("rows")))


def group_trend(rows: DataFrame, group: str, digits: int | None = 2,
                percent: bool = True) -> DataFrame:
    """Per (group, year): total volume, rounded percent change, mean daily close.

    One GROUPING SETS aggregation over the joined rows computes both the
    per-(group, ticker, year) endpoints and the per-(group, date) summed
    closes; a second, small aggregation rolls both up to (group, year).
    The cleaned rows thus have a single consumer -- no branch recomputes
    them -- and both levels shrink map-side before shuffling.
    """
    rows = rows.withColumn("year", year_of("date"))
    # grouping_id bits follow (group, ticker, year, date); 1 marks an
    # aggregated-away column.
    per_ticker_year, per_date = 0b0001, 0b0110
    sets = (rows.groupingSets([[group, "ticker", "year"], [group, "date"]],
                              group, "ticker", "year", "date")
            .agg(F.grouping_id().alias("_gid"),
                 F.min_by("close", "date").alias("_first"),
                 F.max_by("close", "date").alias("_last"),
                 F.sum("volume").alias("_volume"),
                 F.sum("close").alias("_day_close")))
    is_ticker = F.col("_gid") == per_ticker_year
    is_date = F.col("_gid") == per_date
    out = (sets.withColumn("_year", F.coalesce(F.col("year"), year_of("date")))
           .groupBy(group, "_year")
           .agg(F.sum(F.when(is_ticker, F.col("_volume"))).alias("total_volume"),
                F.sum(F.when(is_ticker, F.col("_first"))).alias("sum_first"),
                F.sum(F.when(is_ticker, F.col("_last"))).alias("sum_last"),
                F.avg(F.when(is_date, F.col("_day_close"))).alias("avg_daily_close")))
    pct = change("sum_first", "sum_last", percent)
    if digits is not None:
        pct = round_half_up(pct, digits)
    return out.select(group, F.col("_year").alias("year"), "total_volume",
                      pct.alias("pct_change"), "avg_daily_close")
