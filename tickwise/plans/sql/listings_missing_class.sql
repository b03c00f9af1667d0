-- Listed tickers missing sector or industry.
SELECT *, NOT (sector IS NOT NULL AND sector <> '' AND sector <> 'N/A') AS missing_sector,
       NOT (industry IS NOT NULL AND industry <> '' AND industry <> 'N/A') AS missing_industry
FROM (SELECT DISTINCT * FROM listings)
WHERE NOT (sector IS NOT NULL AND sector <> '' AND sector <> 'N/A')
   OR NOT (industry IS NOT NULL AND industry <> '' AND industry <> 'N/A')
