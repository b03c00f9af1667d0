-- Each update once with its first arrival and delivery count.
SELECT update_id, any_value(ticker) AS ticker, any_value(date) AS date,
       any_value(published_at) AS published_at, min(received_at) AS first_received_at,
       count(*) AS deliveries
FROM bar_updates GROUP BY update_id
