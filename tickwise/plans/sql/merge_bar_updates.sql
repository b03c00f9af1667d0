-- The feed's final bars upserted into the clean history.
WITH fb AS (SELECT * FROM bar_updates
       QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY published_at DESC, update_id DESC) = 1),
d AS (SELECT DISTINCT * FROM daily_prices),
clean AS (SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY ticker, date) = 1)
SELECT ticker, open, close, adj_close, low, high, volume, date FROM fb
UNION ALL
SELECT ticker, open, close, adj_close, low, high, volume, date FROM clean ANTI JOIN fb USING (ticker, date)
