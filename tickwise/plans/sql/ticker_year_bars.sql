-- One yearly bar per ticker.
WITH d AS (SELECT DISTINCT * FROM daily_prices),
clean AS (SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY ticker, date) = 1),
e AS (SELECT ticker, CAST(year(date) AS INTEGER) AS year, date, open, close, high, low, volume,
             row_number() OVER (PARTITION BY ticker, year(date) ORDER BY date) AS rn_first,
             row_number() OVER (PARTITION BY ticker, year(date) ORDER BY date DESC) AS rn_last
      FROM clean)
SELECT ticker, year,
       max(CASE WHEN rn_first = 1 THEN open END) AS open,
       max(CASE WHEN rn_last = 1 THEN close END) AS close,
       max(high) AS high, min(low) AS low, CAST(sum(volume) AS BIGINT) AS volume,
       count(*) AS days
FROM e GROUP BY ticker, year
