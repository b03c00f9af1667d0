-- Each feed ticker-day as known at the midnight that ends it, beside its final bar.
WITH u AS (SELECT * FROM bar_updates
           QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY received_at) = 1),
last AS (SELECT * FROM u
         QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY published_at DESC, update_id DESC) = 1),
known AS (SELECT * FROM u WHERE epoch_us(received_at) < epoch_us(CAST(date + 1 AS TIMESTAMP))
          QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY published_at DESC, update_id DESC) = 1)
SELECT l.ticker, l.date, k.close AS known_close, l.close AS final_close, k.volume AS known_volume,
       l.volume AS final_volume, k.close IS DISTINCT FROM l.close OR k.volume IS DISTINCT FROM l.volume AS revised
FROM last l LEFT JOIN known k USING (ticker, date)
