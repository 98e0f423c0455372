-- Ticks strictly above 50 with their UTC event date and hour.
SELECT event_time, ticker, price, strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS dt,
  strftime(event_time AT TIME ZONE 'UTC', '%H') AS hr
FROM price_ticks WHERE price > 50 AND NOT isnan(price)
