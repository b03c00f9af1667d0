-- Days on which the 50-day mean close crosses the 200-day mean.
WITH d AS (SELECT DISTINCT * FROM daily_prices),
clean AS (SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY ticker, date) = 1),
means AS (SELECT ticker, date, row_number() OVER t AS rn,
                 avg(close) OVER (t ROWS 49 PRECEDING) AS short_avg, avg(close) OVER (t ROWS 199 PRECEDING) AS long_avg
          FROM clean WINDOW t AS (PARTITION BY ticker ORDER BY date)),
states AS (SELECT *, short_avg > long_avg AS above FROM means
           WHERE rn >= 200 AND abs(short_avg - long_avg) > 0.000001),
changes AS (SELECT *, lag(above) OVER (PARTITION BY ticker ORDER BY date) AS was_above FROM states)
SELECT ticker, date, CASE WHEN above THEN 'golden' ELSE 'death' END AS signal, short_avg, long_avg
FROM changes WHERE above <> was_above
