-- Every tick in its UTC event hour bucket, with event time in epoch milliseconds.
SELECT strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%d--%H') AS bucket, epoch_ms(event_time) AS event_time_ms, ticker, price
FROM price_ticks
