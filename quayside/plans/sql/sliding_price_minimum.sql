-- Minimum price per ticker over 30 s event-time windows every 5 s, with the 10 s watermark rule.
WITH t AS (SELECT DISTINCT shard, seq, arrival_ts, event_time, ticker, price FROM price_ticks),
w AS (
  SELECT *, max(event_time) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 10 SECOND AS watermark
  FROM t
),
x AS (
  SELECT ticker, price, watermark,
         make_timestamp(((epoch_ms(event_time) // 5000) * 5000 - k * 5000) * 1000) AS window_start
  FROM w, range(6) r(k)
)
SELECT ticker, window_start, window_start + INTERVAL 30 SECOND AS window_end, min(price) AS min_price
FROM x
WHERE watermark IS NULL OR window_start + INTERVAL 30 SECOND > watermark
GROUP BY ticker, window_start
