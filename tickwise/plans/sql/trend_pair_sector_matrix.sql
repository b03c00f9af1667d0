-- Same-trend pairs counted per unordered sector pair.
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
      FROM te GROUP BY name, sector, year HAVING sum(fc) <> 0),
t AS (SELECT name, sector,
             max(CASE WHEN year = 2016 THEN pct END) AS p16,
             max(CASE WHEN year = 2017 THEN pct END) AS p17,
             max(CASE WHEN year = 2018 THEN pct END) AS p18
      FROM v GROUP BY name, sector HAVING count(*) = 3),
p AS (SELECT a.sector AS s1, b.sector AS s2
      FROM t a JOIN t b ON a.p16 = b.p16 AND a.p17 = b.p17 AND a.p18 = b.p18
      WHERE a.name < b.name AND a.sector <> b.sector)
SELECT least(s1, s2) AS sector_a, greatest(s1, s2) AS sector_b, count(*) AS pairs FROM p GROUP BY ALL
