-- Tickers with at least one percent of all distinct updates (exact counts).
WITH u AS (SELECT DISTINCT ticker, update_id FROM bar_updates),
n AS (SELECT count(DISTINCT update_id) AS total FROM bar_updates)
SELECT ticker, count(*) AS updates, count(*) / any_value(total) AS share
FROM u, n GROUP BY ticker HAVING count(*) >= 0.01 * any_value(total)
