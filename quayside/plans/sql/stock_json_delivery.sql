-- Every tick as a delivered record: event time in epoch milliseconds, ticker, price.
SELECT epoch_ms(event_time) AS event_time_ms, ticker, price FROM price_ticks
