-- Unrounded fractional yearly change per company name, all listed tickers.
WITH d AS (SELECT DISTINCT * FROM daily_prices),
clean AS (SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY ticker, date) = 1),
names AS (SELECT DISTINCT ticker, name FROM listings),
te AS (SELECT DISTINCT name, ticker, CAST(year(date) AS INTEGER) AS year,
              first_value(close) OVER w AS fc, last_value(close) OVER w AS lc
       FROM clean JOIN names USING (ticker)
       WINDOW w AS (PARTITION BY name, ticker, year(date) ORDER BY date
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT name, year, (sum(lc) - sum(fc)) / NULLIF(sum(fc), 0) AS change FROM te GROUP BY name, year
