-- Tickers listed more than once.
SELECT ticker, count(*) AS row_count,
       count(DISTINCT (exchange, name, sector, industry)) AS distinct_rows
FROM listings GROUP BY ticker HAVING count(*) > 1
