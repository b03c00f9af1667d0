-- Per known sector and year: sums of tickers' own first and last closes.
WITH d AS (SELECT DISTINCT * FROM daily_prices),
clean AS (SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY ticker, date) = 1),
lst AS (SELECT DISTINCT * FROM listings),
known AS (SELECT ticker, name, sector FROM lst WHERE sector IS NOT NULL AND sector <> '' AND sector <> 'N/A'),
te AS (SELECT DISTINCT sector, ticker, CAST(year(date) AS INTEGER) AS year,
              first_value(close) OVER w AS fc, last_value(close) OVER w AS lc
       FROM clean JOIN known USING (ticker)
       WINDOW w AS (PARTITION BY sector, ticker, year(date) ORDER BY date
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT sector, year, sum(fc) AS sum_first_close, sum(lc) AS sum_last_close, count(*) AS n_tickers
FROM te GROUP BY sector, year
