"""Data profiling and quality reports over the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import known_label
from tickwise.operators.cleaning import distinct_listings
from tickwise.operators.profile import (
    describe_columns, duplicate_keys, null_profile as column_nulls, table_shape, to_long,
)
from tickwise.schemas import BAR_VALUES, PRICE_COLUMNS
from tickwise.session import checkpoint_dir


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column counts of each table and of prices joined to listings.

    The joined count is never materialised: rows per ticker on each side
    (prices as stored, distinct listing rows) are multiplied and summed,
    so only one row per ticker and task is shuffled.
    """
    frames = [table_shape(df, name) for name, df in tables.items()]
    per_price = tables["daily_prices"].groupBy("ticker").agg(F.count(F.lit(1)).alias("_p"))
    per_listing = (tables["listings"].distinct().groupBy("ticker")
                   .agg(F.count(F.lit(1)).alias("_l")))
    joined = per_price.join(per_listing, "ticker")
    frames.append(joined.agg(F.coalesce(F.sum(F.col("_p") * F.col("_l")), F.lit(0))
                             .cast("bigint").alias("row_count")).select(
        F.lit("prices_with_listings").alias("table_name"), "row_count",
        F.lit(12).cast("int").alias("column_count")))
    return _union(frames)


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts for every column of every table ('N/A' and '' are values)."""
    return _union([column_nulls(df, name) for name, df in tables.items()])


def listings_missing_class(listings: DataFrame) -> DataFrame:
    """Listed tickers missing sector or industry, with flags saying which."""
    d = distinct_listings(listings)
    return (d.select("*", (~known_label("sector")).alias("missing_sector"),
                     (~known_label("industry")).alias("missing_industry"))
            .where(F.col("missing_sector") | F.col("missing_industry")))


def duplicate_price_keys(prices: DataFrame) -> DataFrame:
    """Ticker-days stored more than once, telling copies from restatements.

    Keys are counted on two columns first (combined map-side); only the
    rows of keys that occur more than once -- a small share of the table --
    are then compared as whole rows.
    """
    rows = prices.select(*PRICE_COLUMNS)
    repeated = (rows.groupBy("ticker", "date").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select("ticker", "date"))
    subset = rows.join(repeated, ["ticker", "date"], "left_semi")
    return (duplicate_keys(subset, ["ticker", "date"])
            .select("ticker", "date", "row_count", "distinct_rows",
                    (F.col("distinct_rows") > 1).alias("conflicting")))


def duplicate_listing_keys(listings: DataFrame) -> DataFrame:
    """Tickers listed more than once, with the number of different rows."""
    return duplicate_keys(listings, ["ticker"]).select("ticker", "row_count", "distinct_rows")


def ticker_coverage(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Counts of tickers with prices, listings, both or just one of them."""
    p = prices.select("ticker").distinct().select("ticker", F.lit(True).alias("_p"))
    lst = listings.select("ticker").distinct().select("ticker", F.lit(True).alias("_l"))
    both = p.join(lst, "ticker", "full_outer")
    return both.agg(
        F.count_if(F.col("_p").isNotNull()).alias("priced"),
        F.count_if(F.col("_l").isNotNull()).alias("listed"),
        F.count_if(F.col("_p").isNotNull() & F.col("_l").isNotNull()).alias("both"),
        F.count_if(F.col("_l").isNull()).alias("priced_only"),
        F.count_if(F.col("_p").isNull()).alias("listed_only"))


def orphan_price_tickers(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Tickers with stored prices but no listing: row count and date span.

    Prices are reduced to one row per ticker before the anti-join.
    """
    per_ticker = (prices.groupBy("ticker")
                  .agg(F.count(F.lit(1)).alias("row_count"),
                       F.min("date").alias("first_date"), F.max("date").alias("last_date")))
    return per_ticker.join(listings.select("ticker"), "ticker", "left_anti")


def _priced_listing_rows(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Distinct listing rows whose ticker has at least one price row.

    Prices shrink to their distinct tickers (combined map-side) before the
    semi-join, so only one row per ticker and task is shuffled.
    """
    priced = prices.select("ticker").distinct()
    return distinct_listings(listings).join(priced, "ticker", "left_semi")


def company_cardinality(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Per name: distinct tickers, known sectors and exchanges of priced tickers."""
    rows = _priced_listing_rows(prices, listings)
    return rows.groupBy("name").agg(
        F.count_distinct("ticker").alias("n_tickers"),
        F.count_distinct(F.when(known_label("sector"), F.col("sector"))).alias("n_sectors"),
        F.count_distinct("exchange").alias("n_exchanges"))


def max_cardinality_companies(cardinality: DataFrame) -> DataFrame:
    """The name with the most tickers, sectors and exchanges (ties: smallest name).

    One global aggregation (one partial row per task) picks all three.
    """
    def best(c):
        return F.min_by(F.struct(F.col("name"), F.col(c)),
                        F.struct((-F.col(c)).alias("k"), F.col("name")))
    top = cardinality.agg(best("n_tickers").alias("tickers"),
                          best("n_sectors").alias("sectors"),
                          best("n_exchanges").alias("exchanges"))
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"{m}.name").alias("name"),
                              F.col(f"{m}.{c}").cast("bigint").alias("n"))
                     for m, c in (("tickers", "n_tickers"), ("sectors", "n_sectors"),
                                  ("exchanges", "n_exchanges"))])
    return top.select(F.explode(rows).alias("r")).where(F.col("r.name").isNotNull()).select("r.*")


def multi_sector_companies(prices: DataFrame, listings: DataFrame, n: int = 2) -> DataFrame:
    """Names whose priced tickers sit in exactly ``n`` known sectors."""
    rows = _priced_listing_rows(prices, listings)
    s = rows.groupBy("name").agg(F.array_sort(F.collect_set(
        F.when(known_label("sector"), F.col("sector")))).alias("sectors"))
    return s.where(F.size("sectors") == n)


def multi_exchange_companies(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Names whose priced tickers are on two or more exchanges."""
    rows = _priced_listing_rows(prices, listings)
    s = rows.groupBy("name").agg(F.array_sort(F.collect_set("exchange")).alias("exchanges"),
                                 F.count_distinct("ticker").alias("n_tickers"))
    return s.where(F.size("exchanges") >= 2)


def company_sectors(listings: DataFrame) -> DataFrame:
    """Distinct (name, known sector) pairs with their number of tickers."""
    d = distinct_listings(listings).where(known_label("sector"))
    return d.groupBy("name", "sector").agg(F.count_distinct("ticker").alias("n_tickers"))


def describe_prices(prices: DataFrame) -> DataFrame:
    """Summary statistics of each numeric price column over distinct rows."""
    checkpoint_dir(prices.sparkSession)
    d = prices.select(*PRICE_COLUMNS).distinct().select(*BAR_VALUES).checkpoint()
    return describe_columns(to_long(d, BAR_VALUES))


def describe_company_cardinality(cardinality: DataFrame) -> DataFrame:
    """Summary statistics of tickers, sectors and exchanges per company."""
    checkpoint_dir(cardinality.sparkSession)
    measures = ["n_tickers", "n_sectors", "n_exchanges"]
    long = to_long(cardinality.select(*measures).checkpoint(), measures, "measure")
    return describe_columns(long, "measure")


def price_bar_anomalies(prices: DataFrame) -> DataFrame:
    """Stored bars that break a price rule, one row per (ticker, date, close, rule).

    Rules are checked row by row and only the (rare) breaking rows are
    deduplicated, so no shuffle of the whole table is needed.
    """
    rules = [
        ("close_not_positive", F.col("close") <= 0),
        ("low_above_body", (F.col("low") > F.col("close"))
         | (F.col("open").isNotNull() & (F.col("low") > F.col("open")))),
        ("high_below_body", (F.col("high") < F.col("close"))
         | (F.col("open").isNotNull() & (F.col("high") < F.col("open")))),
        ("low_above_high", F.col("low") > F.col("high")),
        ("negative_volume", F.col("volume") < 0),
    ]
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                      lambda r: r.isNotNull())
    return (prices.select("ticker", "date", "close", F.explode(broken).alias("rule"))
            .distinct())


def preview_prices(prices: DataFrame, n: int = 20) -> DataFrame:
    """The n smallest distinct price rows in ticker, date, close, ... order.

    Every ticker has at least one distinct row, so the n smallest distinct
    rows belong to the n smallest tickers.  Those tickers come from a
    distinct over one column (combined map-side) and a top-n; prices are
    semi-joined to that list of at most n tickers (a broadcast of bounded
    size), and only the remaining rows are deduplicated and ranked.
    """
    order = [F.col(c).asc_nulls_first() for c in
             ("ticker", "date", "close", "volume", "open", "adj_close", "low", "high")]
    first_tickers = (prices.select("ticker").distinct()
                     .orderBy(F.col("ticker").asc_nulls_first()).limit(n))
    candidates = prices.join(F.broadcast(first_tickers), "ticker", "left_semi")
    nulls = prices.where(F.col("ticker").isNull())
    top = (candidates.unionByName(nulls).select(*PRICE_COLUMNS).distinct()
           .orderBy(*order).limit(n))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "ticker", "date", "open", "close", "adj_close", "low", "high", "volume")
