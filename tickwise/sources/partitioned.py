"""The year-partitioned price table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.columns import year_of
from tickwise.schemas import PRICE_COLUMNS


def partition_by_year(prices: DataFrame, path: str, min_year: int = 1998,
                      table: str | None = None) -> None:
    """Store prices from ``min_year`` on under ``path``, one folder per year.

    Rows are copied unchanged (repeats stay) with ``year`` added.  Dynamic
    partition overwrite replaces only the years present in the input, so a
    delivery of recent years leaves older partitions untouched.  Rows are
    range-partitioned on (year, ticker) before writing, so each task writes
    one or two year folders (not one file per year per task) and a year
    holding much of the data is split across tasks by ticker.  With
    ``table`` the folder is registered in the catalog for later SQL.
    """
    spark = prices.sparkSession
    rows = (prices.select(*PRICE_COLUMNS).withColumn("year", year_of("date"))
            .where(F.col("year") >= min_year))
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (rows.repartitionByRange("year", "ticker").write.mode("overwrite")
         .partitionBy("year").parquet(path))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    if table:
        from tickwise.sources.tables import external_table
        external_table(spark, table, path)
        spark.sql(f"MSCK REPAIR TABLE {table}")


def read_year_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Rows of years start..end from the partitioned table.

    The predicate is on the partition column, so only those year folders
    are listed and read (``PartitionFilters`` in the plan).
    """
    return (spark.read.parquet(path)
            .where(F.col("year").between(start, end))
            .select(*PRICE_COLUMNS))
