-- Tickers whose 1998-2018 rows start in 1998 and end in 2018.
SELECT ticker, min(date) AS first_date, max(date) AS last_date
FROM daily_prices WHERE year(date) BETWEEN 1998 AND 2018
GROUP BY ticker
HAVING year(min(date)) = 1998 AND year(max(date)) = 2018
