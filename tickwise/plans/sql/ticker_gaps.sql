-- Runs of trading days with no bar inside each ticker's own span.
WITH cal AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS day
             FROM (SELECT DISTINCT date FROM daily_prices WHERE date IS NOT NULL)),
own AS (SELECT DISTINCT ticker, date FROM daily_prices),
seq AS (SELECT ticker, day AS cur, lag(day) OVER (PARTITION BY ticker ORDER BY day) AS prev
        FROM own JOIN cal USING (date))
SELECT ticker, s.date AS gap_start, e.date AS gap_end, CAST(cur - prev - 1 AS BIGINT) AS missing_days
FROM seq JOIN cal s ON s.day = seq.prev + 1 JOIN cal e ON e.day = seq.cur - 1
WHERE cur - prev > 1
