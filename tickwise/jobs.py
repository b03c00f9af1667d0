"""Command-line batch entry points.

    python -m tickwise.jobs top-growth --prices P --out O [--start 1998 --end 2018 --k 10]
    python -m tickwise.jobs sector-trend --prices P --listings L --out O [--start --end]
    python -m tickwise.jobs same-trend-pairs --prices P --listings L --out O [--years ...]
    python -m tickwise.jobs ingest-lines --lines L --out O
    python -m tickwise.jobs merge-lines --prices P --lines L --out O
    python -m tickwise.jobs merge-feed --prices P --updates U --out O
    python -m tickwise.jobs clean-listings --listings L --out O
    python -m tickwise.jobs partition-prices --prices P --out O [--min-year 1998]
    python -m tickwise.jobs publish --prices P --listings L --out O
    python -m tickwise.jobs reports-from-files --lines L --listings S --out O

Inputs ending in ``.csv`` (or folders of CSV files) are read as delivered
text with the fixed schemas; anything else is read as Parquet.  Outputs are
folders: typed tables as Parquet, reports as headerless tab-separated text.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.cleaning import clean_listings, clean_prices
from tickwise.operators.ingest import classify_lines, FIELD_NAMES, parse_price_lines
from tickwise.operators.merge import delivered_rows, final_bars, upsert_history
from tickwise.plans import delivery, growth, raw_reports, refresh, sectors, trends
from tickwise.schemas import PRICE_COLUMNS
from tickwise.session import build_session, size_shuffles
from tickwise.sources import tables
from tickwise.sources.lines import read_delivered_lines
from tickwise.sources.partitioned import partition_by_year
from tickwise.sources.reports import write_single_file, write_tsv


def _holds(spark: SparkSession, path: str, pattern: str) -> bool:
    """Whether a file at ``path`` or below it, at any depth, is named like ``pattern``."""
    return spark.read.format("binaryFile").option("pathGlobFilter", pattern).option(
        "recursiveFileLookup", True).load(path).select("path").limit(1).count() > 0


def _is_text(spark: SparkSession, path: str) -> bool:
    return path.endswith(".csv") or _holds(spark, path, "*.csv")


def _read_prices(spark: SparkSession, path: str) -> DataFrame:
    """Stored prices, with ``year`` if they are partitioned by it, or the valid lines of CSV files."""
    if _is_text(spark, path):
        return parse_price_lines(read_delivered_lines(spark, path)).select(*PRICE_COLUMNS)
    prices = spark.read.parquet(path)
    return prices.select(*PRICE_COLUMNS, *(c for c in ("year",) if c in prices.columns))


def _read_listings(spark: SparkSession, path: str) -> DataFrame:
    if _is_text(spark, path):
        return tables.read_listings_csv(spark, path)
    return spark.read.parquet(path)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stored (file, line_no, line) Parquet, or a folder of delivered text files."""
    if path.endswith(".parquet") or _holds(spark, path, "*.parquet"):
        return spark.read.parquet(path).select("file", "line_no", "line")
    return read_delivered_lines(spark, path, prefix=path)


def conflicting_keys(prices: DataFrame) -> DataFrame:
    """(ticker, date) keys whose stored rows differ; reported, then left out."""
    from tickwise.plans.profiling import duplicate_price_keys
    return duplicate_price_keys(prices).where("conflicting").select("ticker", "date",
                                                                   "distinct_rows")


def run_top_growth(spark, prices_path, out, start=1998, end=2018, k=10) -> None:
    prices = _read_prices(spark, prices_path)
    write_tsv(conflicting_keys(prices), f"{out}/conflicting_keys")
    report = growth.top_growth(prices, start, end, k).checkpoint()
    write_tsv(report, f"{out}/rows")
    write_single_file(growth.growth_report_lines(report), f"{out}/report", order=["rank"])


def run_sector_trend(spark, prices_path, listings_path, out, start=2004, end=2018) -> None:
    r = sectors.sector_trend(_read_prices(spark, prices_path),
                             _read_listings(spark, listings_path), start, end)
    write_single_file(r, f"{out}/report", order=["sector", "year"])


def run_same_trend_pairs(spark, prices_path, listings_path, out, years=(2016, 2017, 2018),
                         pooled=False) -> None:
    pairs = trends.same_trend_pairs(_read_prices(spark, prices_path),
                                    _read_listings(spark, listings_path), tuple(years), pooled)
    pairs = pairs.checkpoint()
    write_tsv(pairs.repartitionByRange("name1", "name2").sortWithinPartitions("name1", "name2"), f"{out}/rows")
    lines = trends.trend_pair_lines(pairs, tuple(years))
    # Ordered output as range-partitioned part files: no single task holds
    # the (possibly quadratic) pair list.
    (lines.repartitionByRange("name1", "name2").sortWithinPartitions("name1", "name2")
     .select("line").write.mode("overwrite").text(f"{out}/report"))


def run_ingest_lines(spark, lines_path, out) -> None:
    c = classify_lines(_read_lines(spark, lines_path))
    c.where(F.col("reason").isNull()).select("file", "line_no", *FIELD_NAMES) \
        .write.mode("overwrite").parquet(f"{out}/prices")
    c.where(F.col("reason").isNotNull()).select("file", "line_no", "reason", "line") \
        .write.mode("overwrite").parquet(f"{out}/quarantine")


def _merge(spark, prices_path, bars, out) -> None:
    """Upsert ``bars`` into a year-partitioned history in place, or write the merged copy of any other table."""
    prices = _read_prices(spark, prices_path)
    if "year" in prices.columns:
        refresh.merge_into_history(spark, prices_path, bars)
    else:
        upsert_history(prices, bars).write.mode("overwrite").parquet(f"{out}/prices")


def run_merge_lines(spark, prices_path, lines_path, out) -> None:
    run_ingest_lines(spark, lines_path, f"{out}/delivery")
    _merge(spark, prices_path, delivered_rows(spark.read.parquet(f"{out}/delivery/prices")).select(*PRICE_COLUMNS), out)


def run_refresh_sector_report(spark, history_path, lines_path, listings_path, out, start=2004, end=2018) -> None:
    changed = refresh.refresh_sector_report(spark, history_path, _read_lines(spark, lines_path),
                                            _read_listings(spark, listings_path), out, start, end)
    write_single_file(changed, f"{out}/changes", order=["sector", "year"])


def run_reports_from_files(spark, lines_path, listings_path, out) -> None:
    raw_reports.reports_from_lines(spark, _read_lines(spark, lines_path), _read_listings(spark, listings_path),
                                   out).show(truncate=False)


def run_merge_feed(spark, prices_path, updates_path, out) -> None:
    _merge(spark, prices_path, final_bars(spark.read.parquet(updates_path)).select(*PRICE_COLUMNS), out)


def publish_reports(spark: SparkSession, prices: DataFrame, listings: DataFrame,
                    out: str, database: str | None = None) -> DataFrame:
    """Store the three reports and their shared inputs as catalog tables and
    views (replacing stale ones), export each as tab-separated folders and
    return the list of what was published."""
    prefix = f"{database}." if database else ""
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    # Stored first, so that every report reads the cleaned rows instead of the raw ones.
    clean_prices(prices).write.mode("overwrite").parquet(f"{out}/tables/clean_prices")
    prices = tables.external_table(spark, f"{prefix}clean_prices", f"{out}/tables/clean_prices")
    reports = {
        "top_growth": growth.top_growth(prices),
        "sector_trend": sectors.sector_trend(prices, listings),
        "same_trend_pairs": trends.same_trend_pairs(prices, listings),
    }
    intermediates = {
        "company_trends": trends.company_trends(prices, listings),
        "sector_year_endpoints": sectors.sector_year_endpoints(prices, listings),
    }
    published = [(f"{prefix}clean_prices", "table", f"{out}/tables/clean_prices")]
    for name, df in {**intermediates, **reports}.items():
        path = f"{out}/tables/{name}"
        df.write.mode("overwrite").parquet(path)
        tables.external_table(spark, f"{prefix}{name}", path)
        published.append((f"{prefix}{name}", "table", path))
        if name in reports:
            write_tsv(spark.table(f"{prefix}{name}"), f"{out}/export/{name}")
            published.append((f"{prefix}{name}", "tsv", f"{out}/export/{name}"))
    tables.register_view(spark.table(f"{prefix}top_growth"), "top_growth_view")
    published.append(("top_growth_view", "view", ""))
    return spark.createDataFrame(published, "name string, kind string, location string")


def explain_report(spark: SparkSession, a) -> None:
    """Print the formatted physical plan of a report job without running it."""
    if a.job == "top-growth":
        df = growth.top_growth(_read_prices(spark, a.prices), a.start or 1998, a.end or 2018, a.k)
    elif a.job == "sector-trend":
        df = sectors.sector_trend(_read_prices(spark, a.prices),
                                  _read_listings(spark, a.listings), a.start or 2004, a.end or 2018)
    elif a.job == "merge-lines":
        df = delivery.merge_price_lines(_read_prices(spark, a.prices), _read_lines(spark, a.lines))
    elif a.job == "merge-feed":
        df = delivery.merge_bar_updates(_read_prices(spark, a.prices),
                                        spark.read.parquet(a.updates))
    else:
        raise SystemExit("--explain supports top-growth, sector-trend, merge-lines, merge-feed")
    df.explain("formatted")


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="tickwise.jobs")
    ap.add_argument("job")
    ap.add_argument("--prices")
    ap.add_argument("--listings")
    ap.add_argument("--lines")
    ap.add_argument("--updates")
    ap.add_argument("--out", required=True)
    ap.add_argument("--start", type=int)
    ap.add_argument("--end", type=int)
    ap.add_argument("--k", type=int, default=10)
    ap.add_argument("--years", type=int, nargs="+")
    ap.add_argument("--pooled", action="store_true")
    ap.add_argument("--min-year", type=int, default=1998)
    ap.add_argument("--table", default="prices_by_year", help="catalog name of the partitioned prices")
    ap.add_argument("--master")
    ap.add_argument("--shuffle-partitions", type=int,
                    help="fixed shuffle partition count (default: from the input size)")
    ap.add_argument("--explain", action="store_true",
                    help="print the report's formatted physical plan instead of running it")
    a = ap.parse_args(argv)
    spark = build_session(a.master)
    if a.shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(a.shuffle_partitions))
    else:
        size_shuffles(spark, [p for p in (a.prices, a.listings, a.lines, a.updates) if p])
    if a.explain:
        explain_report(spark, a)
        return
    if a.job == "top-growth":
        run_top_growth(spark, a.prices, a.out, a.start or 1998, a.end or 2018, a.k)
    elif a.job == "sector-trend":
        run_sector_trend(spark, a.prices, a.listings, a.out, a.start or 2004, a.end or 2018)
    elif a.job == "same-trend-pairs":
        run_same_trend_pairs(spark, a.prices, a.listings, a.out,
                             a.years or (2016, 2017, 2018), a.pooled)
    elif a.job == "ingest-lines":
        run_ingest_lines(spark, a.lines, a.out)
    elif a.job == "merge-lines":
        run_merge_lines(spark, a.prices, a.lines, a.out)
    elif a.job == "refresh-sector-report":
        run_refresh_sector_report(spark, a.prices, a.lines, a.listings, a.out,
                                  a.start or 2004, a.end or 2018)
    elif a.job == "reports-from-files":
        run_reports_from_files(spark, a.lines, a.listings, a.out)
    elif a.job == "merge-feed":
        run_merge_feed(spark, a.prices, a.updates, a.out)
    elif a.job == "clean-listings":
        clean_listings(_read_listings(spark, a.listings)).write.mode("overwrite") \
            .parquet(a.out)
    elif a.job == "partition-prices":
        partition_by_year(_read_prices(spark, a.prices), a.out, a.min_year, table=a.table)
    elif a.job == "publish":
        publish_reports(spark, _read_prices(spark, a.prices),
                        _read_listings(spark, a.listings), a.out).show(truncate=False)
    else:
        raise SystemExit(f"unknown job {a.job}")


if __name__ == "__main__":
    main()
