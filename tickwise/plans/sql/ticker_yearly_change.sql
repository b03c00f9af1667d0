-- Per ticker and year: first/last dates and closes, percent change.
WITH d AS (SELECT DISTINCT * FROM daily_prices),
clean AS (SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY ticker, date) = 1),
e AS (SELECT DISTINCT ticker, CAST(year(date) AS INTEGER) AS year,
             first_value(date) OVER w AS first_date, last_value(date) OVER w AS last_date,
             first_value(close) OVER w AS first_close, last_value(close) OVER w AS last_close
      FROM clean WINDOW w AS (PARTITION BY ticker, year(date) ORDER BY date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT *, (last_close - first_close) / NULLIF(first_close, 0) * 100 AS pct_change FROM e
