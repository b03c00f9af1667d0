"""Companies in several sectors or on several exchanges, and tickers without a listing, with results by hand.

The market is made up for these tests: the stored test tables hold hardly any such company.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tickwise import schemas
from tickwise.plans import profiling, yearbook

# ticker, exchange, name, sector, industry
LISTINGS = [
    ("TWO.A", "NYSE", "Two Fields", "Energy", "Oil"),
    ("TWO.B", "NASDAQ", "Two Fields", "Health", "Care"),
    ("ONE", "NYSE", "One Field", "Tech", "Chips"),
    ("ONE.B", "NYSE", "One Field", "N/A", "N/A"),
    ("TRI.A", "NYSE", "Three Fields", "Energy", "Oil"),
    ("TRI.B", "NYSE", "Three Fields", "Health", "Care"),
    ("TRI.C", "NYSE", "Three Fields", "Tech", "Chips"),
    ("IDLE", "NASDAQ", "One Field", "Energy", "Oil"),  # listed, but never traded
]
# First and last close of 2016, 2017 and 2018.
CLOSES = {
    "TWO.A": [(10, 11), (10, 12), (10, 13)],
    "TWO.B": [(30, 33), (30, 36), (30, 39)],
    "ONE": [(50, 55), (50, 60), (50, 65)],
    "ONE.B": [(1, 1), (1, 1), (1, 1)],
    "TRI.A": [(10, 20), (10, 10), (10, 10)],
    "TRI.B": [(10, 10), (10, 20), (10, 10)],
    "TRI.C": [(10, 10), (10, 10), (10, 20)],
    "LOST": [(5, 5), (5, 5), (5, 5)],
}


@pytest.fixture(scope="module")
def market(spark):
    rows = [(t, float(c), float(c), float(c), float(c), float(c), 100, dt.date(2016 + i, month, 3))
            for t, years in CLOSES.items() for i, pair in enumerate(years) for month, c in zip((2, 11), pair, strict=True)]
    return (spark.createDataFrame(rows, schemas.PRICES).repartition(3),
            spark.createDataFrame(LISTINGS + LISTINGS[:2], schemas.LISTINGS))


def test_companies_by_sectors_and_exchanges(market):
    prices, listings = market
    two = profiling.multi_sector_companies(prices, listings, 2).collect()
    assert [(r["name"], sorted(r["sectors"])) for r in two] == [("Two Fields", ["Energy", "Health"])]
    three = profiling.multi_sector_companies(prices, listings, 3).collect()
    assert [(r["name"], sorted(r["sectors"])) for r in three] == [("Three Fields", ["Energy", "Health", "Tech"])]
    exchanges = profiling.multi_exchange_companies(prices, listings).collect()
    assert [(r["name"], sorted(r["exchanges"])) for r in exchanges] == [("Two Fields", ["NASDAQ", "NYSE"])]


def test_tickers_without_a_listing(market):
    assert [r["ticker"] for r in profiling.orphan_price_tickers(*market).collect()] == ["LOST"]


def test_a_company_in_two_sectors_counts_once_in_the_market(market):
    rows = {(r["period"], r["level"], r["label"]): r for r in yearbook.market_yearbook(*market).where(
        "period != 'year'").collect() if r["start_year"] in (2010, 2016)}
    whole = rows["all", "market", "ALL"]
    assert (whole["start_year"], whole["tickers"], whole["companies"], whole["days"], whole["volume"]) == (2016, 7, 3, 6, 4200)
    assert (rows["decade", "sector", "Energy"]["tickers"], rows["decade", "sector", "Energy"]["companies"]) == (2, 2)
    assert sum(r["companies"] for (p, level, _), r in rows.items() if (p, level) == ("all", "sector")) == 6
