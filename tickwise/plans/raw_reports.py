"""All yearly reports from delivered price files, by way of catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.columns import year_of
from tickwise.operators.ingest import FIELD_NAMES, classify_lines, line_counts
from tickwise.plans import growth, sectors, trends
from tickwise.schemas import PRICE_COLUMNS
from tickwise.sources.reports import write_tsv
from tickwise.sources.tables import load_table, materialize_table

LINES, LISTINGS = "delivered_lines", "listings"
FIRST_YEAR = 1998


def load_price_lines(spark: SparkSession, lines: DataFrame, root: str) -> dict[str, int]:
    """Load delivered lines as one table, by verdict and year, and return how many met each verdict.

    The lines are read and parsed once: accepted rows from FIRST_YEAR on and
    rejected lines go to folders of their own in the same write, and the counts
    are observed on the way.
    """
    seen = Observation()
    classified = classify_lines(lines).observe(seen, *line_counts())
    rows = (classified.withColumn("accepted", F.col("reason").isNull())
            .withColumn("year", F.when(F.col("accepted"), year_of("date")))
            .where(~F.col("accepted") | (F.col("year") >= FIRST_YEAR))
            .withColumn("line", F.when(~F.col("accepted"), F.col("line")))
            .select("file", "line_no", "line", "reason", *FIELD_NAMES, "accepted", "year"))
    load_table(spark, rows, LINES, root, partition_by=["accepted", "year"])
    return seen.get


def loaded_prices(spark: SparkSession, start: int, end: int) -> DataFrame:
    """Accepted rows of the loaded lines, read from the folders of the years asked for."""
    return (spark.table(LINES).where(F.col("accepted") & F.col("year").between(start, end))
            .select(*PRICE_COLUMNS, "year"))


def rejected_lines(spark: SparkSession) -> DataFrame:
    """The loaded lines that could not become price rows, with the first reason each fails."""
    return spark.table(LINES).where(~F.col("accepted")).select("file", "line_no", "reason", "line")


def reports_from_lines(spark: SparkSession, lines: DataFrame, listings: DataFrame, out: str) -> DataFrame:
    """Run the growth, sector and same-trend reports on delivered ``lines`` (file, line_no, line).

    Prices and listings are loaded as catalog tables, replacing what these held,
    and each report reads only its years and becomes a table of its own.  ``out``
    receives the tables (``tables``), each report as headerless tab-separated
    text (``export``) and the counts of accepted and rejected lines
    (``line_counts``).  Bad lines are kept in the lines table and stop nothing.

    Returns one row per report: its name, first and last year, the accepted
    price rows of these years, repeats included, and the rows of its result.
    """
    tables = f"{out.rstrip('/')}/tables"
    counts = load_price_lines(spark, lines, tables)
    spark.createDataFrame([*counts.items()], "verdict string, lines long").coalesce(1).write.mode("overwrite").json(
        f"{out}/line_counts")
    load_table(spark, listings, LISTINGS, tables)
    stored = spark.table(LISTINGS)
    reports = {
        "top_growth": (1998, 2018, lambda prices: growth.top_growth(prices, 1998, 2018, 10)),
        "sector_trend": (2004, 2018, lambda prices: sectors.sector_trend(prices, stored, 2004, 2018)),
        "same_trend_pairs": (2016, 2018, lambda prices: trends.same_trend_pairs(prices, stored, (2016, 2017, 2018))),
    }
    rows = {r["year"]: r["count"] for r in loaded_prices(spark, FIRST_YEAR, 9999).groupBy("year").count().collect()}
    results = []
    for name, (start, end, report) in reports.items():
        result = materialize_table(spark, lambda report=report, start=start, end=end:
                                   report(loaded_prices(spark, start, end)), f"report_{name}", tables, [LINES, LISTINGS])
        write_tsv(result, f"{out}/export/{name}")
        results.append((name, start, end, sum(n for year, n in rows.items() if start <= year <= end), result.count()))
    return spark.createDataFrame(results, "report string, start_year int, end_year int, price_rows long, result_rows long")
