-- Price records with their UTC event-time year, month, day and hour folders.
SELECT ticker AS symbol, CAST(price AS FLOAT) AS price, volume, epoch_ms(event_time) AS timestamp_ms,
  strftime(event_time AT TIME ZONE 'UTC', '%Y') AS year, strftime(event_time AT TIME ZONE 'UTC', '%m') AS month,
  strftime(event_time AT TIME ZONE 'UTC', '%d') AS day, strftime(event_time AT TIME ZONE 'UTC', '%H') AS hour
FROM price_ticks
