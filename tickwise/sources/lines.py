"""Delivered text files as numbered lines.

Files are read as splittable text (one task per block, never one task per
file), with ``\\n`` as the only line separator so carriage returns reach the
validation step.  A line's number is the count of lines in the earlier
blocks of its file plus its position inside its own block:

* every row gets ``monotonically_increasing_id`` -- consecutive within a
  block, since a task reads its block's lines in order;
* per-(file, block) counts and first ids form a small table, one row per
  block, and a window per file (one row per block) turns the counts into
  the number of lines before each block;
* joining rows to that table gives ``lines before + id - first id + 1``.

Both uses of the rows re-read the same file list with the same splits, so
the ids agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def relative_path(prefix: str | None):
    """``path`` relative to ``prefix`` (kept whole when outside it)."""
    path = F.col("path")
    if not prefix:
        return path
    if "://" in prefix:
        base = prefix.rstrip("/") + "/"
    else:
        # Local paths come back as file:/... or file:///...; compare from one slash.
        base = "/" + prefix.removeprefix("file:").strip("/") + "/"
        path = F.regexp_replace(path, r"^(file:)?/*", "/")
    return F.when(path.startswith(base), F.substring(path, len(base) + 1, 1 << 20)) \
        .otherwise(F.col("path"))


def number_lines(raw: DataFrame, prefix: str | None = None) -> DataFrame:
    """(path, block, line) rows of a text read -> (file, line_no, line)."""
    rows = raw.withColumn("_id", F.monotonically_increasing_id())
    blocks = (rows.groupBy("path", "block")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first")))
    before = F.sum("_n").over(Window.partitionBy("path").orderBy("block")
                              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = blocks.select("path", "block", "_first",
                            F.coalesce(before, F.lit(0)).alias("_before"))
    numbered = rows.join(offsets, ["path", "block"])
    return numbered.select(
        relative_path(prefix).alias("file"),
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "line")


def text_lines(reader) -> DataFrame:
    """Select (path, block, line) from a text reader's loaded DataFrame."""
    return reader.select(F.col("_metadata.file_path").alias("path"),
                         F.col("_metadata.file_block_start").alias("block"),
                         F.col("value").alias("line"))


def read_delivered_lines(spark: SparkSession, path: str, prefix: str | None = None) -> DataFrame:
    """Every line of the delivered files under ``path``, numbered per file."""
    raw = (spark.read.format("text").option("lineSep", "\n")
           .option("recursiveFileLookup", True).load(path))
    return number_lines(text_lines(raw), prefix)
