-- Per name: distinct tickers, known sectors and exchanges of priced tickers.
WITH c AS (SELECT name, count(DISTINCT ticker) AS n_tickers,
             count(DISTINCT CASE WHEN sector IS NOT NULL AND sector <> '' AND sector <> 'N/A' THEN sector END) AS n_sectors,
             count(DISTINCT exchange) AS n_exchanges
      FROM (SELECT DISTINCT * FROM listings) WHERE ticker IN (SELECT ticker FROM daily_prices)
      GROUP BY name)
SELECT * FROM c
