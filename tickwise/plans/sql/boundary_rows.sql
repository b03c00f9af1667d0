-- Rows on each ticker's first and last trading date of each year.
WITH d AS (SELECT DISTINCT * FROM daily_prices),
clean AS (SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY ticker, date) = 1),
b AS (SELECT *, CAST(year(date) AS INTEGER) AS year,
             min(date) OVER (PARTITION BY ticker, year(date)) AS d0,
             max(date) OVER (PARTITION BY ticker, year(date)) AS d1
      FROM clean)
SELECT ticker, year, date, close, volume, date = d0 AS is_first, date = d1 AS is_last
FROM b WHERE date = d0 OR date = d1
