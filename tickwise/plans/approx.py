"""Approximate and heavy-hitter reports for dashboards at full scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import year_of
from tickwise.operators.cleaning import priced_listings

# Log2 of the number of HLL buckets: about 0.4% relative error, and while a
# group holds few distinct tickers the sketch keeps exact coupons, so small
# counts come back exact.
HLL_LG_K = 16
# Rank accuracy of the quantile sketch: rank error at most n / accuracy, a
# tenth of the 1% the report promises; the sketch per group and task stays
# around ten thousand entries.
QUANTILE_ACCURACY = 1000


def approx_sector_year_tickers(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Distinct tickers per (sector, year) from mergeable HLL sketches.

    Sketches are built per task and merged, so no row is shuffled by
    ticker; the per-(sector, year) sketches could equally be stored and
    re-merged for other roll-ups.
    """
    rows = priced_listings(prices, listings).withColumn("year", year_of("date"))
    return (rows.groupBy("sector", "year")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("ticker", HLL_LG_K)).alias("n_tickers")))


def approx_sector_volume_quantiles(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Median and 90th percentile of daily ticker volume per (sector, year).

    ``percentile_approx`` returns values that occur in the group, with rank
    error bounded by n / QUANTILE_ACCURACY, in bounded memory per group.
    """
    rows = (priced_listings(prices, listings).where(F.col("volume").isNotNull())
            .withColumn("year", year_of("date")))
    q = F.percentile_approx("volume", [0.5, 0.9], QUANTILE_ACCURACY)
    return (rows.groupBy("sector", "year")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("sector", "year", "n", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90")))


def heavy_update_tickers(updates: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Tickers holding at least ``min_share`` of all distinct feed updates.

    Repeated deliveries collapse in a map-side-combined aggregation on
    (ticker, update_id); per-ticker counts then combine map-side again.
    The total N is a scalar subquery, evaluated once and inlined.
    """
    per_update = updates.select("ticker", "update_id").distinct()
    per_ticker = per_update.groupBy("ticker").agg(F.count(F.lit(1)).alias("updates"))
    total = per_update.select("update_id").distinct().agg(F.count(F.lit(1))).scalar()
    return (per_ticker.where(F.col("updates") >= F.lit(min_share) * total)
            .select("ticker", "updates",
                    F.try_divide(F.col("updates"), total).cast("double").alias("share")))
