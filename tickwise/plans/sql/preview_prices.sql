-- The 20 smallest distinct price rows.
SELECT CAST(row_number() OVER (ORDER BY ticker NULLS FIRST, date NULLS FIRST, close NULLS FIRST,
              volume NULLS FIRST, open NULLS FIRST, adj_close NULLS FIRST, low NULLS FIRST,
              high NULLS FIRST) AS INTEGER) AS rank,
       ticker, date, open, close, adj_close, low, high, volume
FROM (SELECT DISTINCT * FROM daily_prices)
ORDER BY rank LIMIT 20
