-- Daily index of each known sector, chained from its tickers' mean returns.
WITH d AS (SELECT DISTINCT * FROM daily_prices),
clean AS (SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY ticker, date) = 1),
known AS (SELECT DISTINCT ticker, sector FROM listings
          WHERE sector IS NOT NULL AND sector <> '' AND sector <> 'N/A'),
returns AS (SELECT sector, date, close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS ret
            FROM clean JOIN known USING (ticker) WHERE close > 0),
daily AS (SELECT sector, date, count(ret) AS n_returns, avg(ret) AS mean_return FROM returns GROUP BY ALL)
SELECT sector, date, n_returns, mean_return,
       100 * exp(sum(ln(1 + coalesce(mean_return, 0))) OVER (PARTITION BY sector ORDER BY date)) AS index_value
FROM daily
