"""Delivered end-of-day files and the live feed, merged into the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.cleaning import clean_prices
from tickwise.operators.ingest import parse_price_lines, rejection_reason, split_lines, typed_fields
from tickwise.operators.merge import delivered_rows, final_bars, upsert_history
from tickwise.schemas import BAR_VALUES, PRICE_COLUMNS


def merge_price_lines(history: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert the valid delivered rows into the daily price history."""
    return upsert_history(history, delivered_rows(parse_price_lines(lines)))


def merge_bar_updates(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Fold the feed's final bars into the daily price history."""
    return upsert_history(history, final_bars(updates)).select(*PRICE_COLUMNS)


def reconcile_feed_with_history(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Feed final bars against clean history on the ticker-days both hold."""
    h = clean_prices(history.select(*PRICE_COLUMNS)).select(
        "ticker", "date", F.col("close").alias("history_close"),
        F.col("volume").alias("history_volume"))
    f = final_bars(updates).select("ticker", "date", F.col("close").alias("feed_close"),
                                   F.col("volume").alias("feed_volume"))
    j = h.join(f, ["ticker", "date"])
    return j.select("ticker", "date", "history_close", "feed_close",
                    (F.col("feed_close") - F.col("history_close")).alias("close_diff"),
                    "history_volume", "feed_volume",
                    (F.col("feed_volume") - F.col("history_volume")).alias("volume_diff"))


def reconcile_lines_with_history(history: DataFrame, lines: DataFrame) -> DataFrame:
    """Delivered rows that restate stored ticker-days, against the history."""
    h = clean_prices(history.select(*PRICE_COLUMNS))
    d = delivered_rows(parse_price_lines(lines))
    same = None
    for c in BAR_VALUES:
        eq = h[c].eqNullSafe(d[c])
        same = eq if same is None else (same & eq)
    j = h.join(d, (h.ticker == d.ticker) & (h.date == d.date))
    return j.select(h.ticker, h.date, h.close.alias("history_close"),
                    d.close.alias("delivered_close"),
                    (d.close - h.close).alias("close_diff"), same.alias("same_bar"))


def feed_completeness(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Per trading day of the feed: tickers in the feed, in the stored
    history, in both, and in only one of them.

    Both sides shrink to distinct (date, ticker) pairs (combined map-side);
    history is restricted to the feed's days by a semi-join on the feed's
    distinct dates (a table bounded by the calendar) before the full outer
    join on (date, ticker).
    """
    feed = updates.select("date", "ticker").distinct()
    days = feed.select("date").distinct()
    stored = (history.select("date", "ticker").distinct()
              .join(F.broadcast(days), "date", "left_semi"))
    both = (feed.withColumn("_f", F.lit(True))
            .join(stored.withColumn("_h", F.lit(True)), ["date", "ticker"], "full_outer"))
    in_feed, in_hist = F.col("_f").isNotNull(), F.col("_h").isNotNull()
    return both.groupBy("date").agg(
        F.count_if(in_feed).alias("feed_tickers"),
        F.count_if(in_hist).alias("history_tickers"),
        F.count_if(in_feed & in_hist).alias("both"),
        F.count_if(in_feed & ~in_hist).alias("feed_only"),
        F.count_if(in_hist & ~in_feed).alias("history_only"))


def delivery_audit(lines: DataFrame, history: DataFrame, listings: DataFrame) -> DataFrame:
    """Per delivered file: its lines by kind, unknown tickers, days new or restated, and what it repeats.

    Files are copies when they have the same text under every line number; they
    are compared by two 64-bit sums of line hashes, so no file is gathered in one
    task.  Repeated rows of ``history`` and ``listings`` change nothing.
    """
    typed = typed_fields()
    judged = split_lines(lines).select(
        "file", "line_no", "line", typed["ticker"].alias("ticker"), typed["date"].alias("date"),
        F.when(F.col("is_header"), "header").otherwise(F.coalesce(rejection_reason(), F.lit("valid"))).alias("kind"))
    total = lambda *columns: F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
    kinds = (judged.groupBy("file", "kind")
             .agg(F.count("*").alias("n"), total("line_no", "line").alias("a"), total("line", "line_no").alias("b")))
    rejected = ~F.col("kind").isin("header", "valid")
    of_kind = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    files = (kinds.groupBy("file")
             .agg(F.sum("n").alias("lines"), of_kind(F.col("kind") == "header").alias("headers"),
                  of_kind(F.col("kind") == "valid").alias("valid"), of_kind(rejected).alias("rejected"),
                  F.array_sort(F.collect_list(F.when(rejected, F.struct(F.col("kind").alias("reason"),
                                                                        F.col("n").alias("lines"))))).alias("reasons"),
                  F.sum("a").alias("a"), F.sum("b").alias("b"))
             .withColumn("first", F.min("file").over(Window.partitionBy("lines", "a", "b"))))

    days = judged.where("kind = 'valid'").groupBy("file", "ticker", "date").agg(F.count("*").alias("n"))
    listed = listings.select("ticker").distinct().withColumn("listed", F.lit(True))
    stored = history.select("ticker", "date").distinct().withColumn("stored", F.lit(True))
    keys = (days.join(stored, ["ticker", "date"], "left").join(listed, "ticker", "left").groupBy("file")
            .agg(F.sum(F.when(F.col("listed").isNull(), F.col("n")).otherwise(0)).alias("unlisted"),
                 F.count_if(F.col("stored").isNull()).alias("new_days"), F.count("stored").alias("restated_days")))
    none = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return (files.join(keys, "file", "left")
            .select("file", "lines", "headers", "valid", "rejected", "reasons", none("unlisted"), none("new_days"),
                    none("restated_days"), F.when(F.col("first") != F.col("file"), F.col("first")).alias("copy_of")))
