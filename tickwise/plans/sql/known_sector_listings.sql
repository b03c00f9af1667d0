-- Listed tickers with a known sector.
SELECT DISTINCT ticker, name, sector FROM listings
WHERE sector IS NOT NULL AND sector <> '' AND sector <> 'N/A'
