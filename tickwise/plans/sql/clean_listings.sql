-- Listings, one row per ticker, unknown sector/industry as NULL.
SELECT DISTINCT ticker, exchange, name,
       CASE WHEN sector IS NULL OR sector = '' OR sector = 'N/A' THEN NULL ELSE sector END AS sector,
       CASE WHEN industry IS NULL OR industry = '' OR industry = 'N/A' THEN NULL ELSE industry END AS industry
FROM listings
