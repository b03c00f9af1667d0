-- Row and column counts of each table and of prices joined to listings.
SELECT 'listings' AS table_name, count(*) AS row_count, 5 AS column_count FROM listings
UNION ALL SELECT 'daily_prices', count(*), 8 FROM daily_prices
UNION ALL SELECT 'bar_updates', count(*), 11 FROM bar_updates
UNION ALL SELECT 'price_lines', count(*), 3 FROM price_lines
UNION ALL SELECT 'prices_with_listings', count(*), 12
          FROM daily_prices p JOIN (SELECT DISTINCT * FROM listings) l USING (ticker)
