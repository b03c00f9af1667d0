"""Cleaning of the stored tables: repeated rows, restatements, missing labels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import known_label, year_range_filter
from tickwise.schemas import BAR_VALUES, LISTING_COLUMNS


def clean_prices(prices: DataFrame, start: int | None = None,
                 end: int | None = None) -> DataFrame:
    """One row per (ticker, date): repeats collapse, conflicting keys vanish.

    A key whose stored rows are all identical keeps one copy; a key with two
    different rows (a restatement) is left out entirely.  Both are decided in
    one hash aggregation keyed by (ticker, date): per value column the
    minimum and maximum, plus the minimum and maximum of a per-row bit mask
    of NULL columns.  The rows of a key are identical exactly when the mask
    is the same in all of them and every column's minimum equals its
    maximum (NULL-safe).  The aggregate combines map-side, so repeated
    copies of a key never travel through the shuffle, and (ticker, date)
    keys are small by nature, so a ticker holding much of the table does
    not make one task hot.

    ``start``/``end`` restrict to an inclusive year range before the
    aggregate; the date predicate is pushed into the Parquet scan.  A table
    partitioned by ``year`` is read only in the range's folders.
    """
    if start is not None:
        prices = prices.where(year_range_filter(start, end))
        if "year" in prices.columns:
            prices = prices.where(F.col("year").between(start, end))
    mask = reduce(lambda a, b: a + b, [
        F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0))
        for i, c in enumerate(BAR_VALUES)])
    aggs = [F.min(mask).alias("_mask_lo"), F.max(mask).alias("_mask_hi")]
    for c in BAR_VALUES:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}")]
    grouped = prices.groupBy("ticker", "date").agg(*aggs)
    same = reduce(lambda a, b: a & b,
                  [F.col(f"_lo_{c}").eqNullSafe(F.col(f"_hi_{c}")) for c in BAR_VALUES],
                  F.col("_mask_lo") == F.col("_mask_hi"))
    return grouped.where(same).select(
        "ticker", *[F.col(f"_lo_{c}").alias(c) for c in BAR_VALUES], "date")


def distinct_listings(listings: DataFrame) -> DataFrame:
    """Distinct listing rows: one per ticker, as repeated rows of a ticker are copies.

    A whole-row ``distinct`` plans as a hash aggregate (filters on its
    columns move below it), where keeping the first row per ticker would
    need a sort-based aggregate over the string columns.
    """
    return listings.select(*LISTING_COLUMNS).distinct()


def clean_listings(listings: DataFrame) -> DataFrame:
    """The ticker dimension with unknown sector/industry markers as NULL.

    NULL, empty and exactly 'N/A' become NULL; everything else is kept as
    stored (no trimming, case change or entity decoding).
    """
    d = distinct_listings(listings)
    return d.select(
        "ticker", "exchange", "name",
        F.when(known_label("sector"), F.col("sector")).alias("sector"),
        F.when(known_label("industry"), F.col("industry")).alias("industry"))


def known_sector_listings(listings: DataFrame) -> DataFrame:
    """Listed tickers with a known sector: ticker, name, sector."""
    return (distinct_listings(listings)
            .where(known_label("sector"))
            .select("ticker", "name", "sector"))


def priced_listings(prices: DataFrame, listings: DataFrame,
                    start: int | None = None, end: int | None = None) -> DataFrame:
    """Clean daily prices joined to listings with a known sector.

    The listing side is a per-ticker dimension; the join strategy is left to
    the planner, which broadcasts it while it is under the broadcast
    threshold (statically, or from measured shuffle sizes under adaptive
    execution) and otherwise shuffles both sides on ticker, with adaptive
    skew-join splitting for a ticker that dominates the prices.
    """
    p = clean_prices(prices, start, end)
    return (p.select("ticker", "date", "close", "volume")
            .join(known_sector_listings(listings), "ticker")
            .select("ticker", "date", "close", "volume", "name", "sector"))
