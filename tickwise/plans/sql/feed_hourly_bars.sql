-- Hourly bars from the feed's running daily totals.
WITH u AS (SELECT * FROM bar_updates
           QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY received_at) = 1),
h AS (SELECT *, CAST(hour(published_at AT TIME ZONE 'UTC') AS INTEGER) AS hour FROM u
      WHERE CAST(published_at AT TIME ZONE 'UTC' AS DATE) = date),
r AS (SELECT *, coalesce(last_value(volume IGNORE NULLS) OVER (PARTITION BY ticker, date ORDER BY published_at, update_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS total FROM h),
b AS (SELECT ticker, date, hour, first(close ORDER BY published_at, update_id) AS open, max(close) AS high,
             min(close) AS low, last(close ORDER BY published_at, update_id) AS close,
             last(total ORDER BY published_at, update_id) AS total, count(*) AS updates
      FROM r GROUP BY ticker, date, hour)
SELECT ticker, date, hour, open, high, low, close,
       total - coalesce(lag(total) OVER (PARTITION BY ticker, date ORDER BY hour), 0) AS volume, updates
FROM b
