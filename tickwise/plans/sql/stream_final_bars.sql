-- Final bar per ticker-day once the whole feed has arrived.
WITH fb AS (SELECT * FROM bar_updates
       QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY published_at DESC, update_id DESC) = 1)
SELECT ticker, date, update_id, published_at, open, close, adj_close, low, high, volume FROM fb
