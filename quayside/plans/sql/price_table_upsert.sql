-- The last tick of each symbol in arrival order, in the price table's record shape.
SELECT strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS timestamp, ticker AS symbol,
  CAST(price AS FLOAT) AS price, volume AS volumes
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY arrival_ts DESC, seq DESC) AS r FROM price_ticks) WHERE r = 1
