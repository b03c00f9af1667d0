WITH clean AS (
    SELECT ticker, date, max(volume) AS volume FROM (SELECT DISTINCT * FROM daily_prices)
    GROUP BY ticker, date HAVING count(*) = 1),
bars AS (
    SELECT ticker, name, date, volume, CAST(year(date) AS INTEGER) AS year, exchange, sector, industry
    FROM clean JOIN (SELECT DISTINCT * FROM listings) USING (ticker)),
levels AS (
    SELECT *, 'market' AS level, 'ALL' AS label FROM bars
    UNION ALL SELECT *, 'exchange', exchange FROM bars
    UNION ALL SELECT *, 'sector', sector FROM bars WHERE sector NOT IN ('', 'N/A')
    UNION ALL SELECT *, 'industry', industry FROM bars WHERE industry NOT IN ('', 'N/A')),
periods AS (
    SELECT *, 'year' AS period, year AS start_year FROM levels
    UNION ALL SELECT *, 'decade', year // 10 * 10 FROM levels
    UNION ALL SELECT *, 'all', (SELECT min(year) FROM bars) FROM levels)
SELECT period, start_year, level, label, count(DISTINCT ticker) AS tickers, count(DISTINCT name) AS companies,
       count(DISTINCT date) AS days, CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume
FROM periods GROUP BY period, start_year, level, label
