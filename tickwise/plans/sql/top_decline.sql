-- Ten tickers with the smallest close change 1998-2018, from window-function endpoints.
WITH d AS (SELECT DISTINCT * FROM daily_prices),
clean AS (SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY ticker, date) = 1),
r AS (SELECT * FROM clean WHERE year(date) BETWEEN 1998 AND 2018),
s AS (SELECT ticker, min(date) AS fd, max(date) AS ld, min(low) AS min_low, max(high) AS max_high,
             avg(volume) AS avg_volume FROM r GROUP BY ticker),
e AS (SELECT DISTINCT ticker,
             first_value(close) OVER w AS fc, last_value(close) OVER w AS lc
      FROM r WINDOW w AS (PARTITION BY ticker ORDER BY date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT s.ticker, (lc - fc) / NULLIF(fc, 0) * 100 AS pct_change, min_low, max_high, avg_volume
FROM s JOIN e USING (ticker)
WHERE year(fd) = 1998 AND year(ld) = 2018 AND fc <> 0
ORDER BY pct_change ASC, ticker
LIMIT 10
