-- Tickers with prices, listings, both or one of them.
WITH p AS (SELECT DISTINCT ticker FROM daily_prices), l AS (SELECT DISTINCT ticker FROM listings)
SELECT (SELECT count(*) FROM p) AS priced, (SELECT count(*) FROM l) AS listed,
       (SELECT count(*) FROM p JOIN l USING (ticker)) AS both,
       (SELECT count(*) FROM p WHERE ticker NOT IN (SELECT ticker FROM l)) AS priced_only,
       (SELECT count(*) FROM l WHERE ticker NOT IN (SELECT ticker FROM p)) AS listed_only
