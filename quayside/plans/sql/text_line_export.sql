-- Tumbling price minima rendered as text lines with the window bounds in epoch milliseconds.
WITH t AS (SELECT DISTINCT shard, seq, arrival_ts, event_time, ticker, price FROM price_ticks),
w AS (
  SELECT *, max(event_time) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 10 SECOND AS watermark,
         (epoch_ms(event_time) // 30000) * 30000 AS start_ms
  FROM t
),
m AS (
  SELECT ticker, start_ms, min(price) AS p FROM w
  WHERE watermark IS NULL OR make_timestamp((start_ms + 30000) * 1000) > watermark
  GROUP BY ticker, start_ms
)
SELECT ticker, make_timestamp(start_ms * 1000) AS window_start,
  ticker || ',' || CASE WHEN p IS NULL THEN 'null' WHEN isnan(p) THEN 'NaN'
                        ELSE CAST(round(CAST(p AS DECIMAL(38,10)), 2) AS DECIMAL(38,2))::VARCHAR END
  || ',TimeWindow{start=' || start_ms::VARCHAR || ', end=' || (start_ms + 30000)::VARCHAR || '}' AS line
FROM m
