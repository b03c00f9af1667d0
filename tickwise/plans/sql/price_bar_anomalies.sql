-- Stored bars that break a price rule.
WITH d AS (SELECT DISTINCT * FROM daily_prices)
SELECT DISTINCT ticker, date, close, rule FROM (
  SELECT ticker, date, close, 'close_not_positive' AS rule FROM d WHERE close <= 0
  UNION ALL SELECT ticker, date, close, 'low_above_body' FROM d
            WHERE low > close OR (open IS NOT NULL AND low > open)
  UNION ALL SELECT ticker, date, close, 'high_below_body' FROM d
            WHERE high < close OR (open IS NOT NULL AND high < open)
  UNION ALL SELECT ticker, date, close, 'low_above_high' FROM d WHERE low > high
  UNION ALL SELECT ticker, date, close, 'negative_volume' FROM d WHERE volume < 0)
