-- Price rows from 1998 on with their year.
SELECT *, CAST(year(date) AS INTEGER) AS year FROM daily_prices WHERE year(date) >= 1998
