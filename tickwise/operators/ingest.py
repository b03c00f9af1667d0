"""Validation and typing of delivered end-of-day CSV lines.

Lines arrive as (file, line_no, line).  Each line is cleaned (one trailing
carriage return removed), split on every comma and trimmed, then either
typed into a price row or quarantined with the first reason it fails.  All
checks are built-in string and cast expressions evaluated row by row, so
ingestion is a narrow, shuffle-free map over the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.schemas import PRICE_CSV_HEADER

# Patterns end in \z: $ would also match before a final line break.
# A decimal number: optional sign, digits with at most one point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# An integer: optional sign and digits (range checked by the cast).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A calendar date written yyyy-MM-dd (validity checked by the parse).
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

REASONS = ["empty", "field_count", "bad_ticker", "bad_number", "bad_date"]
NUMBER_FIELDS = ["open", "close", "adj_close", "low", "high"]
FIELD_NAMES = ["ticker", *NUMBER_FIELDS, "volume", "date"]


def split_lines(lines: DataFrame) -> DataFrame:
    """Add ``text`` (line without one trailing CR), ``fields`` (trimmed) and
    ``is_header``."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    return (lines.withColumn("text", text)
            .withColumn("fields", F.transform(F.split(F.col("text"), ",", -1),
                                              lambda f: F.trim(f)))
            .withColumn("is_header", F.trim(F.col("text")) == F.lit(PRICE_CSV_HEADER)))


def _field(i: int):
    return F.get(F.col("fields"), i)


def typed_fields() -> dict:
    """Typed values of the eight fields (NULL where a field does not parse)."""
    out = {"ticker": _field(0)}
    for i, name in enumerate(NUMBER_FIELDS, start=1):
        raw = _field(i)
        out[name] = F.when(raw.rlike(DECIMAL_PATTERN), raw.try_cast("double"))
    vol = _field(6)
    out["volume"] = F.when(vol.rlike(INTEGER_PATTERN), vol.try_cast("bigint"))
    d = _field(7)
    out["date"] = F.when(d.rlike(DATE_PATTERN), F.try_to_date(d, "yyyy-MM-dd"))
    return out


def rejection_reason():
    """The first rule a non-header line breaks, or NULL when it is valid."""
    t = typed_fields()
    bad_number = None
    for name in [*NUMBER_FIELDS, "volume"]:
        cond = t[name].isNull()
        bad_number = cond if bad_number is None else (bad_number | cond)
    return (F.when(F.trim(F.col("text")) == F.lit(""), F.lit("empty"))
            .when(F.size("fields") != 8, F.lit("field_count"))
            .when(_field(0) == F.lit(""), F.lit("bad_ticker"))
            .when(bad_number, F.lit("bad_number"))
            .when(t["date"].isNull(), F.lit("bad_date")))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every non-header line with its ``reason`` (NULL when valid) and typed fields."""
    t = typed_fields()
    s = split_lines(lines).where(~F.col("is_header"))
    return s.select("file", "line_no", "line", rejection_reason().alias("reason"),
                    *[t[c].alias(c) for c in FIELD_NAMES])


def line_counts() -> list:
    """Aggregates for ``DataFrame.observe`` over classified lines: how many are
    accepted, and how many rejected for each reason."""
    reason = F.col("reason")
    return [F.count_if(reason.isNull()).alias("accepted"), *(F.count_if(reason == r).alias(r) for r in REASONS)]


def parse_price_lines(lines: DataFrame) -> DataFrame:
    """Valid lines as typed price rows with their file and line number."""
    c = classify_lines(lines)
    return c.where(F.col("reason").isNull()).select("file", "line_no", *FIELD_NAMES)


def rejected_price_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: non-header lines that cannot become price rows."""
    c = classify_lines(lines)
    return c.where(F.col("reason").isNotNull()).select("file", "line_no", "reason", "line")
