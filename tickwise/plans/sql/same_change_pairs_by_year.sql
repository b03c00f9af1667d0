-- Per year, ordered company pairs in different sectors with equal whole-percent change.
WITH d AS (SELECT DISTINCT * FROM daily_prices),
clean AS (SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY ticker, date) = 1),
lst AS (SELECT DISTINCT * FROM listings),
known AS (SELECT ticker, name, sector FROM lst WHERE sector IS NOT NULL AND sector <> '' AND sector <> 'N/A'),
te AS (SELECT DISTINCT name, sector, ticker, CAST(year(date) AS INTEGER) AS year,
              first_value(close) OVER w AS fc, last_value(close) OVER w AS lc
       FROM clean JOIN known USING (ticker) WHERE year(date) BETWEEN 2016 AND 2018
       WINDOW w AS (PARTITION BY name, sector, ticker, year(date) ORDER BY date
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
v AS (SELECT name, sector, year, CAST(round((sum(lc) - sum(fc)) / NULLIF(sum(fc), 0) * 100) AS BIGINT) AS pct
      FROM te GROUP BY name, sector, year HAVING sum(fc) <> 0)
SELECT a.year, a.name AS name1, a.sector AS sector1, b.name AS name2, b.sector AS sector2, a.pct
FROM v a JOIN v b ON a.year = b.year AND a.pct = b.pct
WHERE a.name <> b.name AND a.sector <> b.sector
