-- Ticker-days stored more than once.
SELECT ticker, date, count(*) AS row_count,
       count(DISTINCT (open, close, adj_close, low, high, volume)) AS distinct_rows,
       count(DISTINCT (open, close, adj_close, low, high, volume)) > 1 AS conflicting
FROM daily_prices GROUP BY ticker, date HAVING count(*) > 1
