-- Changes over holdings of 1 to 20 years from every starting month.
WITH d AS (SELECT DISTINCT * FROM daily_prices),
clean AS (SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY ticker, date) = 1),
p AS (SELECT ticker, year(date) * 12 + month(date) AS month, arg_max(close, date) AS price
      FROM clean WHERE close > 0 GROUP BY ALL),
held AS (SELECT CAST(y AS INTEGER) AS years, ticker, b.price / a.price - 1 AS change, b.price < a.price AS lost
         FROM p a CROSS JOIN unnest([1, 3, 5, 10, 20]) AS t(y) JOIN p b USING (ticker) WHERE b.month = a.month + 12 * y),
ranked AS (SELECT *, row_number() OVER (PARTITION BY years ORDER BY change) AS place,
                  count(*) OVER (PARTITION BY years) AS n FROM held)
SELECT years, count(*) AS holdings, count(DISTINCT ticker) AS tickers, avg(CAST(lost AS INTEGER)) AS loss_share,
       min(change) AS worst, max(change) FILTER (WHERE place = (n + 9) // 10) AS p10,
       max(change) FILTER (WHERE place = (n + 1) // 2) AS p50,
       max(change) FILTER (WHERE place = (9 * n + 9) // 10) AS p90, max(change) AS best
FROM ranked GROUP BY years
