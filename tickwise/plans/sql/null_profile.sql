-- NULL counts of every column of the four tables.
SELECT 'listings' AS table_name, 'ticker' AS column_name, count(*) FILTER (WHERE ticker IS NULL) AS null_count, count(*) FILTER (WHERE ticker IS NULL) > 0 AS has_nulls FROM listings
UNION ALL
SELECT 'listings' AS table_name, 'exchange' AS column_name, count(*) FILTER (WHERE exchange IS NULL) AS null_count, count(*) FILTER (WHERE exchange IS NULL) > 0 AS has_nulls FROM listings
UNION ALL
SELECT 'listings' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS null_count, count(*) FILTER (WHERE name IS NULL) > 0 AS has_nulls FROM listings
UNION ALL
SELECT 'listings' AS table_name, 'sector' AS column_name, count(*) FILTER (WHERE sector IS NULL) AS null_count, count(*) FILTER (WHERE sector IS NULL) > 0 AS has_nulls FROM listings
UNION ALL
SELECT 'listings' AS table_name, 'industry' AS column_name, count(*) FILTER (WHERE industry IS NULL) AS null_count, count(*) FILTER (WHERE industry IS NULL) > 0 AS has_nulls FROM listings
UNION ALL
SELECT 'daily_prices' AS table_name, 'ticker' AS column_name, count(*) FILTER (WHERE ticker IS NULL) AS null_count, count(*) FILTER (WHERE ticker IS NULL) > 0 AS has_nulls FROM daily_prices
UNION ALL
SELECT 'daily_prices' AS table_name, 'open' AS column_name, count(*) FILTER (WHERE open IS NULL) AS null_count, count(*) FILTER (WHERE open IS NULL) > 0 AS has_nulls FROM daily_prices
UNION ALL
SELECT 'daily_prices' AS table_name, 'close' AS column_name, count(*) FILTER (WHERE close IS NULL) AS null_count, count(*) FILTER (WHERE close IS NULL) > 0 AS has_nulls FROM daily_prices
UNION ALL
SELECT 'daily_prices' AS table_name, 'adj_close' AS column_name, count(*) FILTER (WHERE adj_close IS NULL) AS null_count, count(*) FILTER (WHERE adj_close IS NULL) > 0 AS has_nulls FROM daily_prices
UNION ALL
SELECT 'daily_prices' AS table_name, 'low' AS column_name, count(*) FILTER (WHERE low IS NULL) AS null_count, count(*) FILTER (WHERE low IS NULL) > 0 AS has_nulls FROM daily_prices
UNION ALL
SELECT 'daily_prices' AS table_name, 'high' AS column_name, count(*) FILTER (WHERE high IS NULL) AS null_count, count(*) FILTER (WHERE high IS NULL) > 0 AS has_nulls FROM daily_prices
UNION ALL
SELECT 'daily_prices' AS table_name, 'volume' AS column_name, count(*) FILTER (WHERE volume IS NULL) AS null_count, count(*) FILTER (WHERE volume IS NULL) > 0 AS has_nulls FROM daily_prices
UNION ALL
SELECT 'daily_prices' AS table_name, 'date' AS column_name, count(*) FILTER (WHERE date IS NULL) AS null_count, count(*) FILTER (WHERE date IS NULL) > 0 AS has_nulls FROM daily_prices
UNION ALL
SELECT 'bar_updates' AS table_name, 'update_id' AS column_name, count(*) FILTER (WHERE update_id IS NULL) AS null_count, count(*) FILTER (WHERE update_id IS NULL) > 0 AS has_nulls FROM bar_updates
UNION ALL
SELECT 'bar_updates' AS table_name, 'ticker' AS column_name, count(*) FILTER (WHERE ticker IS NULL) AS null_count, count(*) FILTER (WHERE ticker IS NULL) > 0 AS has_nulls FROM bar_updates
UNION ALL
SELECT 'bar_updates' AS table_name, 'date' AS column_name, count(*) FILTER (WHERE date IS NULL) AS null_count, count(*) FILTER (WHERE date IS NULL) > 0 AS has_nulls FROM bar_updates
UNION ALL
SELECT 'bar_updates' AS table_name, 'published_at' AS column_name, count(*) FILTER (WHERE published_at IS NULL) AS null_count, count(*) FILTER (WHERE published_at IS NULL) > 0 AS has_nulls FROM bar_updates
UNION ALL
SELECT 'bar_updates' AS table_name, 'received_at' AS column_name, count(*) FILTER (WHERE received_at IS NULL) AS null_count, count(*) FILTER (WHERE received_at IS NULL) > 0 AS has_nulls FROM bar_updates
UNION ALL
SELECT 'bar_updates' AS table_name, 'open' AS column_name, count(*) FILTER (WHERE open IS NULL) AS null_count, count(*) FILTER (WHERE open IS NULL) > 0 AS has_nulls FROM bar_updates
UNION ALL
SELECT 'bar_updates' AS table_name, 'close' AS column_name, count(*) FILTER (WHERE close IS NULL) AS null_count, count(*) FILTER (WHERE close IS NULL) > 0 AS has_nulls FROM bar_updates
UNION ALL
SELECT 'bar_updates' AS table_name, 'adj_close' AS column_name, count(*) FILTER (WHERE adj_close IS NULL) AS null_count, count(*) FILTER (WHERE adj_close IS NULL) > 0 AS has_nulls FROM bar_updates
UNION ALL
SELECT 'bar_updates' AS table_name, 'low' AS column_name, count(*) FILTER (WHERE low IS NULL) AS null_count, count(*) FILTER (WHERE low IS NULL) > 0 AS has_nulls FROM bar_updates
UNION ALL
SELECT 'bar_updates' AS table_name, 'high' AS column_name, count(*) FILTER (WHERE high IS NULL) AS null_count, count(*) FILTER (WHERE high IS NULL) > 0 AS has_nulls FROM bar_updates
UNION ALL
SELECT 'bar_updates' AS table_name, 'volume' AS column_name, count(*) FILTER (WHERE volume IS NULL) AS null_count, count(*) FILTER (WHERE volume IS NULL) > 0 AS has_nulls FROM bar_updates
UNION ALL
SELECT 'price_lines' AS table_name, 'file' AS column_name, count(*) FILTER (WHERE file IS NULL) AS null_count, count(*) FILTER (WHERE file IS NULL) > 0 AS has_nulls FROM price_lines
UNION ALL
SELECT 'price_lines' AS table_name, 'line_no' AS column_name, count(*) FILTER (WHERE line_no IS NULL) AS null_count, count(*) FILTER (WHERE line_no IS NULL) > 0 AS has_nulls FROM price_lines
UNION ALL
SELECT 'price_lines' AS table_name, 'line' AS column_name, count(*) FILTER (WHERE line IS NULL) AS null_count, count(*) FILTER (WHERE line IS NULL) > 0 AS has_nulls FROM price_lines
