-- Summary statistics of tickers, sectors and exchanges per company.
WITH c AS (SELECT name, count(DISTINCT ticker) AS n_tickers,
             count(DISTINCT CASE WHEN sector IS NOT NULL AND sector <> '' AND sector <> 'N/A' THEN sector END) AS n_sectors,
             count(DISTINCT exchange) AS n_exchanges
      FROM (SELECT DISTINCT * FROM listings) WHERE ticker IN (SELECT ticker FROM daily_prices)
      GROUP BY name),
long AS (UNPIVOT (SELECT CAST(n_tickers AS DOUBLE) AS n_tickers, CAST(n_sectors AS DOUBLE) AS n_sectors,
                         CAST(n_exchanges AS DOUBLE) AS n_exchanges FROM c)
         ON n_tickers, n_sectors, n_exchanges INTO NAME m VALUE v)
SELECT m AS measure, count(v) AS count, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max
FROM long WHERE v IS NOT NULL GROUP BY m
