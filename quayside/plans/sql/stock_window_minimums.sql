-- Four window minima: tumbling and sliding on event time (10 s watermark) and on arrival time.
WITH t AS (SELECT DISTINCT shard, seq, arrival_ts, event_time, ticker, price FROM price_ticks),
w AS (
  SELECT *, max(event_time) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 10 SECOND AS watermark
  FROM t
),
x AS (
  SELECT 'event_tumbling' AS branch, ticker, price, watermark,
         make_timestamp((epoch_ms(event_time) // 30000) * 30000 * 1000) AS window_start FROM w
  UNION ALL
  SELECT 'event_sliding', ticker, price, watermark,
         make_timestamp(((epoch_ms(event_time) // 5000) * 5000 - k * 5000) * 1000) FROM w, range(6) r(k)
  UNION ALL
  SELECT 'proc_tumbling', ticker, price, NULL,
         make_timestamp((epoch_ms(arrival_ts) // 30000) * 30000 * 1000) FROM w
  UNION ALL
  SELECT 'proc_sliding', ticker, price, NULL,
         make_timestamp(((epoch_ms(arrival_ts) // 5000) * 5000 - k * 5000) * 1000) FROM w, range(6) r(k)
)
SELECT branch, ticker, window_start, window_start + INTERVAL 30 SECOND AS window_end, min(price) AS min_price
FROM x
WHERE watermark IS NULL OR window_start + INTERVAL 30 SECOND > watermark
GROUP BY branch, ticker, window_start
