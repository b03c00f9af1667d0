-- Least-squares line of yearly sector volume against year, 2004-2018.
WITH d AS (SELECT DISTINCT * FROM daily_prices),
clean AS (SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY ticker, date) = 1),
known AS (SELECT DISTINCT ticker, sector FROM listings
          WHERE sector IS NOT NULL AND sector <> '' AND sector <> 'N/A'),
v AS (SELECT sector, CAST(year(date) AS DOUBLE) AS year,
             CAST(coalesce(sum(volume), 0) AS DOUBLE) AS total_volume
      FROM clean JOIN known USING (ticker) WHERE year(date) BETWEEN 2004 AND 2018 GROUP BY ALL)
SELECT sector, CAST(count(*) AS INTEGER) AS n_years,
       CASE WHEN count(*) >= 2 THEN regr_slope(total_volume, year) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept(total_volume, year) END AS intercept,
       CASE WHEN count(*) >= 2 THEN regr_intercept(total_volume, year) + regr_slope(total_volume, year) * 2019 END AS forecast_2019
FROM v GROUP BY sector
