-- Price ticks whose 30 s event-time window has closed under a 10 s watermark when they arrive.
WITH t AS (SELECT DISTINCT shard, seq, arrival_ts, event_time, ticker, price FROM price_ticks),
w AS (
  SELECT *, max(event_time) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 10 SECOND AS watermark,
         make_timestamp((epoch_ms(event_time) // 30000) * 30000 * 1000) + INTERVAL 30 SECOND AS window_end
  FROM t
)
SELECT shard, seq, ticker, event_time, arrival_ts, window_end, watermark FROM w WHERE window_end <= watermark
