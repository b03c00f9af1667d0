-- Names with the most tickers, sectors and exchanges.
WITH c AS (SELECT name, count(DISTINCT ticker) AS n_tickers,
             count(DISTINCT CASE WHEN sector IS NOT NULL AND sector <> '' AND sector <> 'N/A' THEN sector END) AS n_sectors,
             count(DISTINCT exchange) AS n_exchanges
      FROM (SELECT DISTINCT * FROM listings) WHERE ticker IN (SELECT ticker FROM daily_prices)
      GROUP BY name)
SELECT * FROM (SELECT 'tickers' AS measure, name, n_tickers AS n FROM c ORDER BY n_tickers DESC, name LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'sectors', name, n_sectors FROM c ORDER BY n_sectors DESC, name LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'exchanges', name, n_exchanges FROM c ORDER BY n_exchanges DESC, name LIMIT 1)
