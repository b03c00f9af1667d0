"""Every report as a function of (spark, tables folder).

Each function reads the stored tables it needs from ``root`` (a folder with
``listings.parquet``, ``daily_prices.parquet``, ``bar_updates.parquet`` and
``price_lines.parquet``), runs the report with its default parameters and
returns the result DataFrame without collecting it.  Jobs that write tables
or run streams put their output in a new folder under the session's
checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import cleaning
from tickwise.operators.ingest import parse_price_lines, rejected_price_lines as rejected
from tickwise.plans import (approx, delivery, feed_quality, growth, holdings, models, profiling, refresh,
                            sectors, signals, undo, yearbook)
from tickwise.session import run_folder
from tickwise.sources.partitioned import partition_by_year, read_year_range
from tickwise.sources.tables import read_table


def _prices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "daily_prices")


def _listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listings")


def _updates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bar_updates")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_lines")


def _all_tables(spark: SparkSession, root: str) -> dict:
    return {name: read_table(spark, root, name)
            for name in ("listings", "daily_prices", "bar_updates", "price_lines")}


# Growth and per-ticker reports

def top_growth(spark, root):
    return growth.top_growth(_prices(spark, root), 1998, 2018, 10)


def top_decline(spark, root):
    return growth.top_decline(_prices(spark, root), 1998, 2018, 10)


def full_span_tickers(spark, root):
    return growth.full_span_tickers(_prices(spark, root), 1998, 2018)


def ticker_range_stats(spark, root):
    return growth.ticker_range_stats(_prices(spark, root), 1998, 2018)


def ticker_yearly_change(spark, root):
    return growth.ticker_yearly_change(_prices(spark, root))


def boundary_rows(spark, root):
    return growth.boundary_rows(_prices(spark, root))


def ticker_year_bars(spark, root):
    return growth.ticker_year_bars(_prices(spark, root))


def growth_report_lines(spark, root):
    return growth.growth_report_lines(growth.top_growth(_prices(spark, root), 1998, 2018, 10))


# Listings

def clean_listings(spark, root):
    return cleaning.clean_listings(_listings(spark, root))


def known_sector_listings(spark, root):
    return cleaning.known_sector_listings(_listings(spark, root))


def priced_listings(spark, root):
    return cleaning.priced_listings(_prices(spark, root), _listings(spark, root))


def company_sectors(spark, root):
    return profiling.company_sectors(_listings(spark, root))


# Sector, exchange and industry reports

def sector_trend(spark, root):
    return sectors.sector_trend(_prices(spark, root), _listings(spark, root), 2004, 2018)


def exchange_year_trend(spark, root):
    return sectors.exchange_year_trend(_prices(spark, root), _listings(spark, root), 2004, 2018)


def industry_trend(spark, root):
    return sectors.industry_trend(_prices(spark, root), _listings(spark, root), 2004, 2018)


def sector_year_volume(spark, root):
    return sectors.sector_year_volume(_prices(spark, root), _listings(spark, root))


def sector_year_endpoints(spark, root):
    return sectors.sector_year_endpoints(_prices(spark, root), _listings(spark, root))


def sector_daily_close(spark, root):
    return sectors.sector_daily_close(_prices(spark, root), _listings(spark, root))


def sector_year_avg_daily_close(spark, root):
    return sectors.sector_year_avg_daily_close(_prices(spark, root), _listings(spark, root))


def sector_year_ticker_count(spark, root):
    return sectors.sector_year_ticker_count(_prices(spark, root), _listings(spark, root))


def sector_yearly_change(spark, root):
    return sectors.sector_yearly_change(_prices(spark, root), _listings(spark, root))


# Company trends and pairs


# Profiling and data quality

def table_shapes(spark, root):
    return profiling.table_shapes(_all_tables(spark, root))


def null_profile(spark, root):
    return profiling.null_profile(_all_tables(spark, root))


def listings_missing_class(spark, root):
    return profiling.listings_missing_class(_listings(spark, root))


def duplicate_price_keys(spark, root):
    return profiling.duplicate_price_keys(_prices(spark, root))


def duplicate_listing_keys(spark, root):
    return profiling.duplicate_listing_keys(_listings(spark, root))


def ticker_coverage(spark, root):
    return profiling.ticker_coverage(_prices(spark, root), _listings(spark, root))


def orphan_price_tickers(spark, root):
    return profiling.orphan_price_tickers(_prices(spark, root), _listings(spark, root))


def company_cardinality(spark, root):
    return profiling.company_cardinality(_prices(spark, root), _listings(spark, root))


def max_cardinality_companies(spark, root):
    return profiling.max_cardinality_companies(
        profiling.company_cardinality(_prices(spark, root), _listings(spark, root)))


def multi_sector_companies(spark, root):
    return profiling.multi_sector_companies(_prices(spark, root), _listings(spark, root), 2)


def multi_exchange_companies(spark, root):
    return profiling.multi_exchange_companies(_prices(spark, root), _listings(spark, root))


def describe_prices(spark, root):
    return profiling.describe_prices(_prices(spark, root))


def describe_company_cardinality(spark, root):
    return profiling.describe_company_cardinality(
        profiling.company_cardinality(_prices(spark, root), _listings(spark, root)))


def price_bar_anomalies(spark, root):
    return profiling.price_bar_anomalies(_prices(spark, root))


def preview_prices(spark, root):
    return profiling.preview_prices(_prices(spark, root), 20)


# Delivered files and the live feed, batch form

def ingest_price_lines(spark, root):
    return parse_price_lines(_lines(spark, root))


def rejected_price_lines(spark, root):
    return rejected(_lines(spark, root))


def merge_price_lines(spark, root):
    return delivery.merge_price_lines(_prices(spark, root), _lines(spark, root))


def merge_bar_updates(spark, root):
    return delivery.merge_bar_updates(_prices(spark, root), _updates(spark, root))


def reconcile_feed_with_history(spark, root):
    return delivery.reconcile_feed_with_history(_prices(spark, root), _updates(spark, root))


def reconcile_lines_with_history(spark, root):
    return delivery.reconcile_lines_with_history(_prices(spark, root), _lines(spark, root))


# Stored layouts

def partition_prices_by_year(spark, root):
    out = run_folder(spark, "prices_by_year")
    partition_by_year(_prices(spark, root), out, 1998, table="prices_by_year")
    return spark.read.parquet(out).select(
        "ticker", "open", "close", "adj_close", "low", "high", "volume", "date",
        F.col("year").cast("int").alias("year"))


def prices_in_year_range(spark, root):
    out = run_folder(spark, "prices_by_year")
    partition_by_year(_prices(spark, root), out, 1998)
    return read_year_range(spark, out, 2016, 2018)


def refresh_sector_report(spark, root):
    history = run_folder(spark, "prices_by_year")
    partition_by_year(_prices(spark, root), history, min_year=0)
    return refresh.refresh_sector_report(spark, history, _lines(spark, root), _listings(spark, root),
                                         run_folder(spark, "sector_refresh"))


def delivery_audit(spark, root):
    return delivery.delivery_audit(_lines(spark, root), _prices(spark, root), _listings(spark, root))


def undo_delivery(spark, root):
    """Deliver all files, then take back the last one that is no redelivery, with its redelivery."""
    history, replaced = run_folder(spark, "prices_by_year"), run_folder(spark, "replaced_bars")
    partition_by_year(_prices(spark, root), history, min_year=0)
    lines = _lines(spark, root)
    undo.deliver(spark, history, replaced, lines)
    file = lines.where("not endswith(file, '.retry')").agg(F.max("file")).first()[0]
    return undo.undo_delivery(spark, history, replaced, lines, [file, f"{file}.retry"], run_folder(spark, "undone"))


def publish_report_tables(spark, root):
    from tickwise.jobs import publish_reports
    out = run_folder(spark, "published")
    return publish_reports(spark, _prices(spark, root), _listings(spark, root), out)


# Approximate and heavy-hitter reports

def approx_sector_year_tickers(spark, root):
    return approx.approx_sector_year_tickers(_prices(spark, root), _listings(spark, root))


def approx_sector_volume_quantiles(spark, root):
    return approx.approx_sector_volume_quantiles(_prices(spark, root), _listings(spark, root))


def heavy_update_tickers(spark, root):
    return approx.heavy_update_tickers(_updates(spark, root), 0.01)


# Models


def sector_volume_trend_fit(spark, root):
    v = sectors.sector_year_volume(_prices(spark, root), _listings(spark, root))
    v = v.where(F.col("year").between(2004, 2018))
    fit = models.linear_trend(v, "sector", "year", "total_volume", 2019)
    return fit.select("sector", F.col("n").alias("n_years"), "slope", "intercept",
                      F.col("forecast").alias("forecast_2019"))


def up_year_classifier(spark, root):
    return models.up_year_classifier(_prices(spark, root), 2012)


# Reports of this library beyond the three published jobs

def sector_drawdown(spark, root):
    return sectors.sector_drawdown(_prices(spark, root), _listings(spark, root))


def ticker_gaps(spark, root):
    return growth.ticker_gaps(_prices(spark, root))


def feed_completeness(spark, root):
    return delivery.feed_completeness(_prices(spark, root), _updates(spark, root))


def sector_rotation(spark, root):
    return sectors.sector_rotation(_prices(spark, root), _listings(spark, root))


def exchange_listing_flows(spark, root):
    return sectors.exchange_listing_flows(_prices(spark, root), _listings(spark, root))


def market_yearbook(spark, root):
    return yearbook.market_yearbook(_prices(spark, root), _listings(spark, root))


# Signals, co-movement and feed quality


def sector_index(spark, root):
    return signals.sector_index(_prices(spark, root), _listings(spark, root))


def moving_average_crossovers(spark, root):
    return signals.moving_average_crossovers(_prices(spark, root), 50, 200)


def market_breadth(spark, root):
    return signals.market_breadth(_prices(spark, root))


def momentum_backtest(spark, root):
    return holdings.momentum_backtest(_prices(spark, root))


def holding_period_odds(spark, root):
    return holdings.holding_period_odds(_prices(spark, root), (1, 3, 5, 10, 20))


def feed_hourly_bars(spark, root):
    return feed_quality.feed_hourly_bars(_updates(spark, root))


def bars_known_at_close(spark, root):
    return feed_quality.bars_known_at_close(_updates(spark, root))


def feed_publisher_lag(spark, root):
    return feed_quality.feed_publisher_lag(_updates(spark, root), read_table(spark, root, "update_publishers"))
