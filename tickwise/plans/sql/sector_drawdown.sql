-- Per known sector and year: worst fall of the summed daily close from its running peak.
WITH d AS (SELECT DISTINCT * FROM daily_prices),
clean AS (SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY ticker, date) = 1),
known AS (SELECT DISTINCT ticker, sector FROM listings
          WHERE sector IS NOT NULL AND sector <> '' AND sector <> 'N/A'),
daily AS (SELECT sector, CAST(year(date) AS INTEGER) AS year, date, sum(close) AS sc
          FROM clean JOIN known USING (ticker) GROUP BY ALL),
peaks AS (SELECT *, max(sc) OVER w AS peak FROM daily
          WINDOW w AS (PARTITION BY sector, year ORDER BY date
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
withdate AS (SELECT p.*, (SELECT max(q.date) FROM daily q WHERE q.sector = p.sector
                          AND q.year = p.year AND q.date <= p.date AND q.sc = p.peak) AS peak_date,
                    sc / NULLIF(peak, 0) - 1 AS dd FROM peaks p),
ranked AS (SELECT *, row_number() OVER (PARTITION BY sector, year
                                        ORDER BY dd NULLS FIRST, date) AS rn FROM withdate)
SELECT sector, year, dd AS max_drawdown, peak_date, date AS trough_date FROM ranked WHERE rn = 1
