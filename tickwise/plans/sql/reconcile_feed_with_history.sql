-- Feed final bars against the clean history on shared ticker-days.
WITH fb AS (SELECT * FROM bar_updates
       QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY published_at DESC, update_id DESC) = 1),
d AS (SELECT DISTINCT * FROM daily_prices),
clean AS (SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY ticker, date) = 1)
SELECT h.ticker, h.date, h.close AS history_close, fb.close AS feed_close,
       fb.close - h.close AS close_diff, h.volume AS history_volume, fb.volume AS feed_volume,
       fb.volume - h.volume AS volume_diff
FROM clean h JOIN fb USING (ticker, date)
