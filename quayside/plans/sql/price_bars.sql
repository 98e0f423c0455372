-- Price bars per ticker and minute of event time.
WITH ticks AS (
  SELECT DISTINCT shard, seq, ticker, event_time, price, volume FROM price_ticks WHERE price > 0 AND isfinite(price)
)
SELECT ticker, date_trunc('minute', event_time) AS minute, arg_min(price, (event_time, seq, shard)) AS open, max(price) AS high,
  min(price) AS low, arg_max(price, (event_time, seq, shard)) AS close, CAST(sum(coalesce(volume, 0)) AS BIGINT) AS volume,
  sum(price * coalesce(volume, 0)) / nullif(sum(coalesce(volume, 0)), 0) AS vwap, count(*) AS ticks
FROM ticks GROUP BY 1, 2
