-- Minimum price per ticker and 30 s event-time window, rows behind the 10 s watermark left out.
WITH t AS (SELECT DISTINCT shard, seq, arrival_ts, event_time, ticker, price FROM price_ticks),
w AS (
  SELECT *, max(event_time) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 10 SECOND AS watermark,
         make_timestamp((epoch_ms(event_time) // 30000) * 30000 * 1000) AS window_start
  FROM t
)
SELECT ticker, window_start, window_start + INTERVAL 30 SECOND AS window_end, min(price) AS min_price
FROM w
WHERE watermark IS NULL OR window_start + INTERVAL 30 SECOND > watermark
GROUP BY ticker, window_start
