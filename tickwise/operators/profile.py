"""Profiling building blocks: shapes, NULL counts, key checks, summaries."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """One row: table_name, row_count (repeats included), column_count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"))


def null_profile(df: DataFrame, name: str) -> DataFrame:
    """Per column: NULL count and whether any.  One aggregation pass, then a
    fixed-size unpivot of the single result row."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count"))
                     for c in df.columns])
    return (counts.select(F.explode(rows).alias("r"))
            .select(F.lit(name).alias("table_name"), "r.column_name",
                    F.col("r.null_count").cast("bigint").alias("null_count"),
                    (F.col("r.null_count") > 0).alias("has_nulls")))


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys with two or more rows: row_count and distinct_rows (NULL equals NULL).

    First an aggregation over whole rows (copies combine map-side), then
    one per key; both shuffle only already-reduced rows.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (per_row.groupBy(*keys)
            .agg(F.sum("_copies").alias("row_count"),
                 F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("row_count") > 1))


# Values that one task sorts at most to find a quantile, unless more are equal.
SORTED = 20_000
# Cut points taken from a sketch, and how far off their ranks may be (a share of all values).
CUTS, SKETCH, OFF = 200, 1024, 0.006


def _cuts():
    """Evenly spaced approximate quantiles of ``value``, lowest and highest included."""
    shares = F.array(*(F.lit(i / CUTS) for i in range(CUTS + 1)))
    return F.kll_sketch_get_quantile_double(F.kll_sketch_agg_double("value", F.lit(SKETCH)), shares)


@dataclass
class Bracket:
    """The range of values known to hold one quantile: ``below`` values lie under it, ``inside`` in it."""

    of: object
    q: float
    place: float
    low: float
    high: float
    cuts: list[float]
    inside: int
    below: int = 0
    off: float = OFF
    done: bool = False

    @property
    def ranks(self) -> tuple[int, int]:
        """The two ranks, from 0, between which the quantile's place lies."""
        return math.floor(self.place), math.ceil(self.place)

    def proposal(self) -> tuple[float, float]:
        """A narrower range that should hold both places."""
        first, last = ((rank - self.below + end) / self.inside for end, rank in enumerate(self.ranks))
        return (self.cuts[max(0, math.floor((first - self.off) * CUTS))],
                self.cuts[min(CUTS, math.ceil((last + self.off) * CUTS))])

    def narrow(self, low: float, high: float, under: int, inside: int, cuts: list[float] | None) -> None:
        """Take over the proposal if it holds both places; else look further out next time."""
        first, last = self.ranks
        if self.below + under <= first and last < self.below + under + inside:
            self.done = inside == self.inside or low == high
            self.low, self.high, self.cuts = low, high, cuts
            self.below, self.inside = self.below + under, inside
        else:
            self.off *= 4
            self.done = self.off > 1


def interpolated(q: float, n: int) -> float:
    """Place of a quantile among n sorted values, from 0: between two values it is interpolated."""
    return q * (n - 1)


def nearest_rank(q: float, n: int) -> float:
    """Place of the smallest value that at least a share q of n sorted values doesn't exceed."""
    return max(0, math.ceil(round(q * n, 6)) - 1)


def exact_quantiles(values: DataFrame, by: str, probs: list[float], most: int = SORTED,
                    summary: list | None = None, place: Callable[[float, int], float] = interpolated) -> DataFrame:
    """(by, q, value): exact quantiles per ``by``, at the ``place`` that q has among n sorted values.

    ``values`` has (by, value) rows; nulls are ignored.  A sketch of the values
    brackets each quantile; a pass over the values then counts what lies below
    and inside the bracket, so an unlucky sketch costs another pass but never
    the result.  Brackets shrink about a hundredfold a pass until ``most``
    values are left, and only these are sorted.  Nothing but sums, sketches and
    those values is shuffled.  What the driver holds is a few numbers for each
    ``by``, which names measures, not data.

    ``summary`` may pass the rows of ``summarise(values, by)``.
    """
    spark, kind = values.sparkSession, values.schema[by].dataType.simpleString()
    if summary is None:
        summary = summarise(values, by)
    brackets = [Bracket(r[by], q, place(q, r["count"]), r["min"], r["max"], r["cuts"], r["count"]) for r in summary for q in probs]

    def held(rows: list[tuple], columns: str) -> DataFrame:
        """The values inside the bracket of each row."""
        known = F.broadcast(spark.createDataFrame(rows, f"_by {kind}, q double, low double, high double{columns}"))
        return (values.select(by, "value").where("value is not null")
                .join(known, F.col(by).eqNullSafe(F.col("_by")) & F.col("value").between(F.col("low"), F.col("high"))))

    while wide := [b for b in brackets if b.inside > most and not b.done]:
        asked = {(b.of, b.q): (b, *b.proposal()) for b in wide}
        chosen = F.when(F.col("value").between(F.col("a"), F.col("b")), F.col("value"))
        found = (held([(b.of, b.q, b.low, b.high, low, high) for b, low, high in asked.values()], ", a double, b double")
                 .groupBy("_by", "q", (F.col("value") >= F.col("a")).alias("reached"))
                 .agg(F.count("*").alias("all"), F.count(chosen).alias("inside"),
                      F.kll_sketch_agg_double(chosen, F.lit(SKETCH)).alias("sketch"))
                 .withColumn("cuts", F.when(F.col("inside") > 0, F.kll_sketch_get_quantile_double(
                     "sketch", F.array(*(F.lit(i / CUTS) for i in range(CUTS + 1)))))).drop("sketch").collect())
        counts = {(r["_by"], r["q"], r["reached"]): r for r in found}
        for (of, q), (bracket, low, high) in asked.items():
            under, inside = counts.get((of, q, False)), counts.get((of, q, True))
            bracket.narrow(low, high, under["all"] if under else 0, inside["inside"] if inside else 0,
                           inside["cuts"] if inside else None)

    rows = [(b.of, b.q, b.low, b.high, b.below, *b.ranks, float(b.place - b.ranks[0])) for b in brackets]
    keys = ["_by", "q", "below", "first", "last", "part"]
    equal = (held(rows, ", below long, first long, last long, part double").groupBy(*keys, "value")
             .agg(F.count("*").alias("copies")))
    upto = F.col("below") + F.sum("copies").over(Window.partitionBy("_by", "q").orderBy("value"))
    at = lambda rank: F.max(F.when((F.col("upto") - F.col("copies") <= F.col(rank)) & (F.col(rank) < F.col("upto")),
                                    F.col("value")))
    return (equal.withColumn("upto", upto).groupBy("_by", "q", "part").agg(at("first").alias("a"), at("last").alias("b"))
            .select(F.col("_by").alias(by), "q", (F.col("a") + (F.col("b") - F.col("a")) * F.col("part")).alias("value")))


def summarise(values: DataFrame, by: str) -> list:
    """Count, mean, sample deviation, extremes and sketched cut points of each ``by``: one pass, one row each."""
    return (values.where("value is not null").groupBy(by)
            .agg(F.count("*").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
                 F.min("value").alias("min"), F.max("value").alias("max"), _cuts().alias("cuts")).collect())


def describe_columns(values: DataFrame, by: str = "column_name") -> DataFrame:
    """count, mean, sample std, min, linear-interpolated quartiles and max per ``by``.

    ``values`` holds (by, value) rows; NULL values are ignored.  The rows are
    read several times, so store them first if they are costly to make.
    """
    summary = summarise(values, by)
    kind = values.schema[by].dataType.simpleString()
    first = values.sparkSession.createDataFrame(
        [(r[by], r["count"], r["mean"], r["std"], r["min"], r["max"]) for r in summary],
        f"{by} {kind}, count long, mean double, std double, min double, max double")
    quartile = lambda p: F.max(F.when(F.col("q") == p, F.col("value")))
    quartiles = (exact_quantiles(values, by, [0.25, 0.5, 0.75], summary=summary)
                 .groupBy(by).agg(quartile(0.25).alias("p25"), quartile(0.5).alias("p50"), quartile(0.75).alias("p75")))
    return first.join(quartiles, by).select(by, "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def to_long(df: DataFrame, columns: list[str], by: str = "column_name") -> DataFrame:
    """Unpivot numeric columns into (by, value double) rows."""
    return df.unpivot([], [F.col(c).cast("double").alias(c) for c in columns], by, "value")
