-- Per trading day: updates, late arrivals, worst delay and corrections.
WITH u AS (SELECT update_id, any_value(date) AS date, any_value(published_at) AS published_at,
                  min(received_at) AS arrival FROM bar_updates GROUP BY update_id)
SELECT date, count(*) AS updates,
       count(*) FILTER (WHERE epoch_us(arrival) - epoch_us(published_at) > 60000000) AS late,
       max((epoch_us(arrival) - epoch_us(published_at)) / 1e6) AS max_delay_seconds,
       count(*) FILTER (WHERE CAST(published_at AT TIME ZONE 'UTC' AS DATE) > date) AS corrections
FROM u GROUP BY date
