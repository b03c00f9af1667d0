-- Groups of tickers linked by chains of correlated pairs.
WITH RECURSIVE d AS (SELECT DISTINCT * FROM daily_prices),
clean AS (SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY ticker, date) = 1),
ends AS (SELECT ticker, year(date) * 12 + month(date) AS month, arg_max(close, date) AS close
         FROM clean GROUP BY ALL),
changes AS (SELECT n.ticker, n.month, n.close / b.close - 1 AS change
            FROM ends n JOIN ends b ON b.ticker = n.ticker AND b.month = n.month - 1
            WHERE b.close <> 0 AND n.month BETWEEN 2016 * 12 + 1 AND 2018 * 12 + 12),
named AS (SELECT * FROM changes JOIN (SELECT DISTINCT ticker, name FROM listings) USING (ticker)),
pairs AS (SELECT a.ticker AS ticker1, b.ticker AS ticker2, count(*) AS months,
                 CASE WHEN max(a.change) - min(a.change) > 1e-12 AND max(b.change) - min(b.change) > 1e-12
                      THEN corr(a.change, b.change) END AS correlation
          FROM named a JOIN named b ON a.month = b.month AND a.ticker < b.ticker AND a.name <> b.name
          GROUP BY ALL HAVING count(*) >= 24),
edges AS (SELECT ticker1 AS a, ticker2 AS b FROM pairs WHERE correlation >= 0.9
          UNION ALL SELECT ticker2, ticker1 FROM pairs WHERE correlation >= 0.9),
reach AS (SELECT a AS ticker, a AS other FROM edges
          UNION SELECT r.ticker, e.b FROM reach r JOIN edges e ON e.a = r.other)
SELECT ticker, min(other) AS group_id, count(*) AS members FROM reach GROUP BY ticker
