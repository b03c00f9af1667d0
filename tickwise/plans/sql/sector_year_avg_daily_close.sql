-- Per known sector and year: mean of the summed daily close.
WITH d AS (SELECT DISTINCT * FROM daily_prices),
clean AS (SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY ticker, date) = 1),
lst AS (SELECT DISTINCT * FROM listings),
known AS (SELECT ticker, name, sector FROM lst WHERE sector IS NOT NULL AND sector <> '' AND sector <> 'N/A'),
daily AS (SELECT sector, date, sum(close) AS sc FROM clean JOIN known USING (ticker) GROUP BY sector, date)
SELECT sector, CAST(year(date) AS INTEGER) AS year, avg(sc) AS avg_daily_close, count(*) AS days
FROM daily GROUP BY ALL
