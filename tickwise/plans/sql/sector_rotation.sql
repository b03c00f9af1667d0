-- Per year: each known sector's rank by yearly change and its move from the year before.
WITH d AS (SELECT DISTINCT * FROM daily_prices),
clean AS (SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY ticker, date) = 1),
known AS (SELECT DISTINCT ticker, sector FROM listings
          WHERE sector IS NOT NULL AND sector <> '' AND sector <> 'N/A'),
te AS (SELECT DISTINCT sector, ticker, CAST(year(date) AS INTEGER) AS year,
              first_value(close) OVER w AS fc, last_value(close) OVER w AS lc
       FROM clean JOIN known USING (ticker)
       WINDOW w AS (PARTITION BY sector, ticker, year(date) ORDER BY date
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
c AS (SELECT sector, year, (sum(lc) - sum(fc)) / NULLIF(sum(fc), 0) AS change
      FROM te GROUP BY sector, year),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY change DESC NULLS LAST) AS INTEGER) AS rank
      FROM c)
SELECT sector, year, change, rank,
       CAST(CASE WHEN lag(year) OVER s = year - 1 THEN lag(rank) OVER s - rank END AS INTEGER)
         AS rank_change
FROM r WINDOW s AS (PARTITION BY sector ORDER BY year)
