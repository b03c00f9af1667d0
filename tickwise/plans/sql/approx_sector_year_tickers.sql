-- Approximate distinct tickers per known sector and year (exact here).
WITH d AS (SELECT DISTINCT * FROM daily_prices),
clean AS (SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY ticker, date) = 1),
lst AS (SELECT DISTINCT * FROM listings),
known AS (SELECT ticker, name, sector FROM lst WHERE sector IS NOT NULL AND sector <> '' AND sector <> 'N/A')
SELECT sector, CAST(year(date) AS INTEGER) AS year, count(DISTINCT ticker) AS n_tickers
FROM clean JOIN known USING (ticker) GROUP BY ALL
