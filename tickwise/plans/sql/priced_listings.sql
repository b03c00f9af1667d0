-- Clean prices joined to listings with a known sector.
WITH d AS (SELECT DISTINCT * FROM daily_prices),
clean AS (SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY ticker, date) = 1),
lst AS (SELECT DISTINCT * FROM listings),
known AS (SELECT ticker, name, sector FROM lst WHERE sector IS NOT NULL AND sector <> '' AND sector <> 'N/A')
SELECT c.ticker, c.date, c.close, c.volume, k.name, k.sector FROM clean c JOIN known k USING (ticker)
