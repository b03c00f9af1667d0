-- Per ticker over 1998-2018: lowest low, highest high, mean volume, trading days.
WITH d AS (SELECT DISTINCT * FROM daily_prices),
clean AS (SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY ticker, date) = 1)
SELECT ticker, min(low) AS min_low, max(high) AS max_high, avg(volume) AS avg_volume,
       count(*) AS days
FROM clean WHERE year(date) BETWEEN 1998 AND 2018 GROUP BY ticker
