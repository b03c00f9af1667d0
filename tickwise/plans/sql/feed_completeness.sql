-- Per feed day: tickers in the feed, in the stored history, in both, in only one.
WITH f AS (SELECT DISTINCT date, ticker FROM bar_updates),
h AS (SELECT DISTINCT date, ticker FROM daily_prices WHERE date IN (SELECT date FROM f)),
j AS (SELECT coalesce(f.date, h.date) AS date, f.ticker IS NOT NULL AS in_feed,
             h.ticker IS NOT NULL AS in_hist
      FROM f FULL OUTER JOIN h ON f.date = h.date AND f.ticker = h.ticker)
SELECT date, count(*) FILTER (WHERE in_feed) AS feed_tickers,
       count(*) FILTER (WHERE in_hist) AS history_tickers,
       count(*) FILTER (WHERE in_feed AND in_hist) AS both,
       count(*) FILTER (WHERE in_feed AND NOT in_hist) AS feed_only,
       count(*) FILTER (WHERE in_hist AND NOT in_feed) AS history_only
FROM j GROUP BY date
