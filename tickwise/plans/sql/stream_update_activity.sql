-- Distinct updates per ticker and minute of publication.
WITH u AS (SELECT DISTINCT update_id, ticker, published_at FROM bar_updates)
SELECT ticker, date_trunc('minute', published_at) AS window_start, count(*) AS updates
FROM u GROUP BY ALL
