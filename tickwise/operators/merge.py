"""Upserts keyed by (ticker, date): newest version of a bar wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.cleaning import clean_prices
from tickwise.schemas import BAR_VALUES, PRICE_COLUMNS


def latest_per_key(rows: DataFrame, keys: list[str], order: list[str],
                   values: list[str]) -> DataFrame:
    """Per key, the values of the row with the greatest ``order`` tuple.

    A single max_by aggregation with a struct ordering: it combines
    map-side, so repeated deliveries and hot keys shrink before the
    shuffle, and no row is ever compared outside its key.
    """
    best = F.max_by(F.struct(*[F.col(c) for c in values]),
                    F.struct(*[F.col(c) for c in order]))
    return rows.groupBy(*keys).agg(best.alias("_v")).select(*keys, "_v.*")


def final_bars(updates: DataFrame) -> DataFrame:
    """The final bar of each (ticker, date) in the feed: latest published_at,
    ties by greatest update_id.  Copies of one update are identical, so
    they cannot change the choice."""
    return latest_per_key(updates, ["ticker", "date"], ["published_at", "update_id"],
                          ["update_id", "published_at", *BAR_VALUES])


def delivered_rows(parsed: DataFrame) -> DataFrame:
    """One delivered row per (ticker, date): greatest file, then line_no."""
    return latest_per_key(parsed, ["ticker", "date"], ["file", "line_no"],
                          ["file", "line_no", *BAR_VALUES])


def upsert_history(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming bars replace or extend the history.

    History keys without an incoming bar keep their (clean) row; a key with
    conflicting history rows and no incoming bar is left out.  The anti-join
    runs on (ticker, date), the partitioning the history's cleaning
    aggregate already produced, so the history is shuffled once.  Applying
    the same incoming rows twice gives the same table.
    """
    new = incoming.select(*PRICE_COLUMNS)
    kept = clean_prices(history.select(*PRICE_COLUMNS)).join(
        new.select("ticker", "date"), ["ticker", "date"], "left_anti")
    return kept.select(*PRICE_COLUMNS).unionByName(new)
