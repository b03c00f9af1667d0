"""Trend lists and groups against brute force over the pair reports."""

from __future__ import annotations

from collections import defaultdict

from tests.compare import run_duckdb
from tickwise import queries

VALUES_SQL = """
WITH d AS (SELECT DISTINCT * FROM daily_prices),
clean AS (SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY ticker, date) = 1),
known AS (SELECT DISTINCT ticker, name, sector FROM listings
          WHERE sector IS NOT NULL AND sector <> '' AND sector <> 'N/A'),
te AS (SELECT DISTINCT name, sector, ticker, CAST(year(date) AS INTEGER) AS year,
              first_value(close) OVER w AS fc, last_value(close) OVER w AS lc
       FROM clean JOIN known USING (ticker) WHERE year(date) BETWEEN 2016 AND 2018
       WINDOW w AS (PARTITION BY name, sector, ticker, year(date) ORDER BY date
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT name, sector, year, CAST(round((sum(lc) - sum(fc)) / sum(fc) * 100) AS BIGINT) AS pct
FROM te GROUP BY name, sector, year HAVING sum(fc) <> 0
"""


def _expected_trends(root):
    v = run_duckdb(VALUES_SQL, root)
    by = defaultdict(dict)
    for r in v.itertuples(index=False):
        by[(r.name, r.sector)][int(r.year)] = int(r.pct)
    return {k: tuple(d[y] for y in (2016, 2017, 2018)) for k, d in by.items() if len(d) == 3}


def test_changes_ignore_price_scale(spark, sf001):
    from pyspark.sql import functions as F
    from tickwise.plans import growth
    from tickwise.sources.tables import read_table
    prices = read_table(spark, sf001, "daily_prices")
    scaled = prices.select("ticker", *[(F.col(c) * 8).alias(c) for c in
                                       ("open", "close", "adj_close", "low", "high")],
                           "volume", "date")
    a = {r["ticker"]: r["pct_change"] for r in growth.top_growth(prices).collect()}
    b = {r["ticker"]: r["pct_change"] for r in growth.top_growth(scaled).collect()}
    assert a.keys() == b.keys()
    for t in a:
        assert abs(a[t] - b[t]) <= 1e-9 * max(1.0, abs(a[t]))


def test_multi_sector_and_exchange_companies(spark, odd):
    card = run_duckdb("""
        SELECT name, coalesce(list_sort(list(DISTINCT sector) FILTER (WHERE sector IS NOT NULL
                 AND sector <> '' AND sector <> 'N/A')), []) AS sectors,
               list_sort(list(DISTINCT exchange)) AS exchanges, count(DISTINCT ticker) AS n
        FROM (SELECT DISTINCT * FROM listings)
        WHERE ticker IN (SELECT ticker FROM daily_prices) GROUP BY name""", odd)
    two = {r.name: list(r.sectors) for r in card.itertuples() if len(r.sectors) == 2}
    multi = {r.name: (list(r.exchanges), r.n)
             for r in card.itertuples() if len(r.exchanges) >= 2}
    got_two = {r["name"]: r["sectors"]
               for r in queries.multi_sector_companies(spark, odd).collect()}
    got_multi = {r["name"]: (r["exchanges"], r["n_tickers"])
                 for r in queries.multi_exchange_companies(spark, odd).collect()}
    assert got_two == two
    assert got_multi == multi
