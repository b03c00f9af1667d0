-- Price rows of 2016-2018.
SELECT * FROM daily_prices WHERE year(date) BETWEEN 2016 AND 2018
