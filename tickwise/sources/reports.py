"""Text exports of reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.formatting import plain_number


def write_tsv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with headerless tab-separated part files."""
    (df.write.mode("overwrite").option("sep", "\t").option("header", False)
     .option("nullValue", "").option("emptyValue", "").csv(path))


def write_single_file(df: DataFrame, path: str, order=None, sep: str = "\t") -> None:
    """Write a small ordered report as a single text file (one part file).

    Meant for reports whose size is bounded by the query (top-k lists,
    per-sector-year tables): all rows pass through one task.  Doubles are
    written as the shortest plain decimal (never with an exponent), NULL as
    an empty field.
    """
    def text_of(field):
        c = F.col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            return plain_number(c.cast("double"))
        return c.cast("string")

    text = df if "line" in df.columns else df.select(
        F.concat_ws(sep, *[F.coalesce(text_of(f), F.lit("")) for f in df.schema.fields])
        .alias("line"), *([F.col(c) for c in (order or [])]))
    out = text.repartition(1)
    if order:
        out = out.sortWithinPartitions(*order)
    out.select("line").write.mode("overwrite").text(path)
