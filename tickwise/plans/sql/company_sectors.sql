-- Distinct (name, known sector) pairs with their number of tickers.
SELECT name, sector, count(DISTINCT ticker) AS n_tickers FROM (SELECT DISTINCT * FROM listings)
WHERE sector IS NOT NULL AND sector <> '' AND sector <> 'N/A' GROUP BY name, sector
