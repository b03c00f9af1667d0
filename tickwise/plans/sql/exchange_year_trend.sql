-- Per exchange and year 2004-2018: volume, change of summed endpoints, mean summed daily close.
WITH d AS (SELECT DISTINCT * FROM daily_prices),
clean AS (SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY ticker, date) = 1),
dim AS (SELECT DISTINCT ticker, exchange AS g FROM (SELECT DISTINCT * FROM listings) ),
j AS (SELECT c.*, dim.g, CAST(year(c.date) AS INTEGER) AS year FROM clean c JOIN dim USING (ticker)
      WHERE year(c.date) BETWEEN 2004 AND 2018),
te AS (SELECT DISTINCT g, ticker, year,
              first_value(close) OVER w AS fc, last_value(close) OVER w AS lc
       FROM j WINDOW w AS (PARTITION BY g, ticker, year ORDER BY date
                           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
ge AS (SELECT g, year, sum(fc) AS sf, sum(lc) AS sl FROM te GROUP BY g, year),
vol AS (SELECT g, year, CAST(sum(volume) AS BIGINT) AS total_volume FROM j GROUP BY g, year),
daily AS (SELECT g, year, date, sum(close) AS sc FROM j GROUP BY g, year, date),
avgd AS (SELECT g, year, avg(sc) AS avg_daily_close FROM daily GROUP BY g, year)
SELECT ge.g AS exchange, ge.year, total_volume, round((sl - sf) / NULLIF(sf, 0) * 100, 2) AS pct_change,
       avg_daily_close
FROM ge JOIN vol USING (g, year) JOIN avgd USING (g, year)
