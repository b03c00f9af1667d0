-- Per exchange and year: active tickers, first-bar years and last-bar years.
WITH ty AS (SELECT DISTINCT ticker, CAST(year(date) AS INTEGER) AS year FROM daily_prices
            WHERE date IS NOT NULL),
span AS (SELECT ticker, min(year) AS fy, max(year) AS ly FROM ty GROUP BY ticker),
dim AS (SELECT DISTINCT ticker, exchange FROM listings),
fin AS (SELECT max(year) AS y FROM ty)
SELECT exchange, year, count(*) AS active,
       count(*) FILTER (WHERE year = fy) AS first_bars,
       CASE WHEN year < (SELECT y FROM fin) THEN count(*) FILTER (WHERE year = ly) END AS last_bars
FROM ty JOIN span USING (ticker) JOIN dim USING (ticker)
GROUP BY exchange, year
