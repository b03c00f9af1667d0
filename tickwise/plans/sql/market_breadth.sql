-- Per trading day: tickers that rose, fell and reached 52-week highs or lows.
WITH d AS (SELECT DISTINCT * FROM daily_prices),
clean AS (SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY ticker, date) = 1),
moves AS (SELECT date, close, high, low, lag(close) OVER t AS before,
                 date - min(date) OVER (PARTITION BY ticker) >= 364 AS known,
                 max(high) OVER (t RANGE BETWEEN INTERVAL 364 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS top,
                 min(low) OVER (t RANGE BETWEEN INTERVAL 364 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS bottom
          FROM clean WINDOW t AS (PARTITION BY ticker ORDER BY date)),
days AS (SELECT date, count(*) FILTER (WHERE close > before) AS advancing,
                count(*) FILTER (WHERE close < before) AS declining, count(*) FILTER (WHERE close = before) AS unchanged,
                count(*) FILTER (WHERE known AND high > top) AS new_highs,
                count(*) FILTER (WHERE known AND low < bottom) AS new_lows
         FROM moves GROUP BY date)
SELECT *, CAST(sum(advancing - declining) OVER (ORDER BY date) AS BIGINT) AS advance_line FROM days
