"""Per-ticker reports: growth ranking, range statistics and yearly bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import change, year_of, year_range_filter
from tickwise.functions.formatting import plain_number
from tickwise.operators.cleaning import clean_prices
from tickwise.operators.endpoints import ticker_year_endpoints
from tickwise.session import checkpoint_dir


def range_summary(prices: DataFrame, start: int, end: int) -> DataFrame:
    """Per ticker over years start..end of clean prices, in one aggregation:
    first/last date and close, lowest low, highest high, mean volume, days."""
    p = clean_prices(prices, start, end)
    return (p.groupBy("ticker")
            .agg(F.min("date").alias("first_date"),
                 F.max("date").alias("last_date"),
                 F.min_by("close", "date").alias("first_close"),
                 F.max_by("close", "date").alias("last_close"),
                 F.min("low").alias("min_low"),
                 F.max("high").alias("max_high"),
                 F.avg("volume").alias("avg_volume"),
                 F.count(F.lit(1)).alias("days")))


def _eligible_growth(prices: DataFrame, start: int, end: int,
                     percent: bool = True) -> DataFrame:
    s = range_summary(prices, start, end)
    return (s.where((year_of("first_date") == start) & (year_of("last_date") == end))
            .select("ticker",
                    change("first_close", "last_close", percent).alias("pct_change"),
                    "min_low", "max_high", "avg_volume"))


def top_growth(prices: DataFrame, start: int = 1998, end: int = 2018,
               k: int = 10, percent: bool = True) -> DataFrame:
    """The k tickers whose close grew most from the start to the end year.

    Eligible tickers have clean rows in both boundary years (gaps between
    are allowed).  pct_change is the unrounded percent change from the
    close on the earliest date to the close on the latest date in range;
    NULL (ranked last) when the earliest close is 0.  Ties go to the
    smaller ticker; ``percent=False`` gives the fraction.  ``orderBy().limit(k)``
    plans as a top-k per partition followed by a k-row merge, never a
    global sort.
    """
    return (_eligible_growth(prices, start, end, percent)
            .orderBy(F.col("pct_change").desc_nulls_last(), F.col("ticker").asc())
            .limit(k))


def top_decline(prices: DataFrame, start: int = 1998, end: int = 2018,
                k: int = 10) -> DataFrame:
    """The k eligible tickers whose close fell most (NULL changes left out)."""
    return (_eligible_growth(prices, start, end)
            .where(F.col("pct_change").isNotNull())
            .orderBy(F.col("pct_change").asc(), F.col("ticker").asc())
            .limit(k))


def full_span_tickers(prices: DataFrame, start: int = 1998, end: int = 2018) -> DataFrame:
    """Tickers whose first row in range is in ``start`` and last in ``end``.

    Only dates matter, so repeated or conflicting rows make no difference
    and no cleaning aggregate is needed: one min/max aggregation per ticker.
    """
    s = (prices.where(year_range_filter(start, end))
         .groupBy("ticker")
         .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date")))
    return s.where((year_of("first_date") == start) & (year_of("last_date") == end))


def ticker_range_stats(prices: DataFrame, start: int = 1998, end: int = 2018) -> DataFrame:
    """Per ticker in range: lowest low, highest high, mean volume, trading days."""
    return range_summary(prices, start, end).select(
        "ticker", "min_low", "max_high", "avg_volume", "days")


def ticker_yearly_change(prices: DataFrame) -> DataFrame:
    """Per (ticker, year): first/last date, closes on them and percent change."""
    e = ticker_year_endpoints(clean_prices(prices))
    return e.select("ticker", "year", "first_date", "last_date", "first_close",
                    "last_close", change("first_close", "last_close").alias("pct_change"))


def boundary_rows(prices: DataFrame) -> DataFrame:
    """Price rows on each ticker's first and last trading date of each year.

    Instead of joining the year bounds back to the facts, one aggregation
    per (ticker, year) carries the close and volume of both boundary dates
    (min_by/max_by), and the two ends are then unfolded into rows; a year
    with a single date gives one row flagged both first and last.
    """
    p = clean_prices(prices).withColumn("year", year_of("date"))
    ends = (p.groupBy("ticker", "year")
            .agg(F.min("date").alias("d0"), F.min_by("close", "date").alias("c0"),
                 F.min_by("volume", "date").alias("v0"),
                 F.max("date").alias("d1"), F.max_by("close", "date").alias("c1"),
                 F.max_by("volume", "date").alias("v1")))
    sides = F.array(
        F.struct(F.col("d0").alias("date"), F.col("c0").alias("close"),
                 F.col("v0").alias("volume"), F.lit(True).alias("is_first"),
                 (F.col("d0") == F.col("d1")).alias("is_last")),
        F.when(F.col("d1") != F.col("d0"), F.struct(
            F.col("d1").alias("date"), F.col("c1").alias("close"),
            F.col("v1").alias("volume"), F.lit(False).alias("is_first"),
            F.lit(True).alias("is_last"))))
    return (ends.select("ticker", "year", F.explode(sides).alias("b"))
            .where(F.col("b").isNotNull())
            .select("ticker", "year", "b.date", "b.close", "b.volume",
                    "b.is_first", "b.is_last"))


def ticker_year_bars(prices: DataFrame) -> DataFrame:
    """One yearly bar per (ticker, year) from clean daily bars."""
    p = clean_prices(prices).withColumn("year", year_of("date"))
    return (p.groupBy("ticker", "year")
            .agg(F.min_by("open", "date").alias("open"),
                 F.max_by("close", "date").alias("close"),
                 F.max("high").alias("high"),
                 F.min("low").alias("low"),
                 F.sum("volume").alias("volume"),
                 F.count(F.lit(1)).alias("days")))


def growth_report_lines(report: DataFrame) -> DataFrame:
    """The ranked report as tab-separated text lines, rank from 1.

    Ranks come from the report's own order (it holds at most k rows, so the
    single-partition window is bounded by k).  Numbers are written as the
    shortest plain decimal that reads back to the same double.
    """
    ranked = report.withColumn(
        "rank", F.row_number().over(Window.orderBy(
            F.col("pct_change").desc_nulls_last(), F.col("ticker").asc())).cast("int"))
    def field(c):
        return F.coalesce(plain_number(F.col(c)), F.lit(""))

    line = F.concat_ws(
        "\t", F.col("ticker"),
        F.when(F.col("pct_change").isNull(), F.lit(""))
        .otherwise(F.concat(plain_number(F.col("pct_change")), F.lit("%"))),
        field("min_low"), field("max_high"), field("avg_volume"))
    return ranked.select("rank", line.alias("line"))


def trading_calendar(prices: DataFrame) -> DataFrame:
    """Every date with at least one stored bar, numbered from 0 in order.

    One row per trading day (about 250 a year), so the numbering window and
    the broadcasts of this table are bounded by the calendar, not the data.
    """
    days = prices.select("date").where(F.col("date").isNotNull()).distinct()
    checkpoint_dir(prices.sparkSession)
    # Checkpointed: the calendar is read by several joins of one report.
    return (days.select("date", (F.row_number().over(Window.orderBy("date")) - 1).alias("day"))
            .checkpoint(eager=True))


def ticker_gaps(prices: DataFrame) -> DataFrame:
    """Runs of trading days on which a ticker has no bar, inside its own span.

    For consecutive stored dates of a ticker, the trading days strictly
    between them form a gap: gap_start and gap_end are its first and last
    missing trading day and missing_days their number.  The calendar is
    every date on which any ticker traded.  The per-ticker window holds at
    most one row per trading day.
    """
    cal = trading_calendar(prices)
    own = prices.select("ticker", "date").distinct().join(F.broadcast(cal), "date")
    w = Window.partitionBy("ticker").orderBy("day")
    runs = (own.withColumn("_prev", F.lag("day").over(w))
            .where(F.col("day") - F.col("_prev") > 1)
            .select("ticker", (F.col("_prev") + 1).alias("_s"), (F.col("day") - 1).alias("_e")))
    start = cal.select(F.col("day").alias("_s"), F.col("date").alias("gap_start"))
    end = cal.select(F.col("day").alias("_e"), F.col("date").alias("gap_end"))
    return (runs.join(F.broadcast(start), "_s").join(F.broadcast(end), "_e")
            .select("ticker", "gap_start", "gap_end",
                    (F.col("_e") - F.col("_s") + 1).cast("bigint").alias("missing_days")))
