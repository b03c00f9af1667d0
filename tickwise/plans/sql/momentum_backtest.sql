-- Monthly returns of the tenth of tickers that rose most over a year, beside those of all tickers.
WITH d AS (SELECT DISTINCT * FROM daily_prices),
clean AS (SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY ticker, date) = 1),
p AS (SELECT ticker, date_trunc('month', date)::DATE AS month, arg_max(close, date) AS price
      FROM clean WHERE close > 0 GROUP BY ALL),
scored AS (SELECT a.ticker, (a.month + INTERVAL 1 MONTH)::DATE AS month, round(a.price / b.price - 1, 6) AS score,
                  coalesce(c.price / a.price - 1, 0) AS earned
           FROM p a JOIN p b ON b.ticker = a.ticker AND b.month = a.month - INTERVAL 12 MONTH
           LEFT JOIN p c ON c.ticker = a.ticker AND c.month = a.month + INTERVAL 1 MONTH),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY score DESC, ticker) AS place,
                  (count(*) OVER (PARTITION BY month) + 9) // 10 AS n FROM scored
           WHERE month <= (SELECT max(month) FROM p)),
months AS (SELECT month, count(*) AS candidates, count(*) FILTER (WHERE place <= n) AS picks,
                  avg(earned) FILTER (WHERE place <= n) AS picks_return, avg(earned) AS market_return
           FROM ranked GROUP BY month)
SELECT *, 100 * product(1 + picks_return) OVER (ORDER BY month) AS picks_value,
       100 * product(1 + market_return) OVER (ORDER BY month) AS market_value
FROM months
