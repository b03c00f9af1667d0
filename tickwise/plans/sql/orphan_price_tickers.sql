-- Tickers with prices but no listing.
SELECT ticker, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date
FROM daily_prices WHERE ticker NOT IN (SELECT ticker FROM listings) GROUP BY ticker
