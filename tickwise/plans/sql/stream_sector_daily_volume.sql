-- Per known sector and day: volume of the final bars.
WITH fb AS (SELECT * FROM bar_updates
       QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY published_at DESC, update_id DESC) = 1),
known AS (SELECT DISTINCT ticker, sector FROM listings
          WHERE sector IS NOT NULL AND sector <> '' AND sector <> 'N/A')
SELECT sector, date, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS n_tickers
FROM fb JOIN known USING (ticker) GROUP BY sector, date
