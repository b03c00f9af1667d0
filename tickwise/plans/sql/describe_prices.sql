-- Summary statistics of numeric price columns over distinct rows.
WITH d AS (SELECT DISTINCT * FROM daily_prices),
long AS (UNPIVOT (SELECT CAST(open AS DOUBLE) AS open, CAST(close AS DOUBLE) AS close,
                         CAST(adj_close AS DOUBLE) AS adj_close, CAST(low AS DOUBLE) AS low,
                         CAST(high AS DOUBLE) AS high, CAST(volume AS DOUBLE) AS volume FROM d)
         ON open, close, adj_close, low, high, volume INTO NAME m VALUE v)
SELECT m AS column_name, count(v) AS count, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max
FROM long WHERE v IS NOT NULL GROUP BY m
