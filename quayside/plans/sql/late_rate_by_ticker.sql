-- Per ticker and hour of arrival: ticks behind a 10 s watermark for 30 s event-time windows, and their share.
WITH t AS (SELECT DISTINCT shard, seq, arrival_ts, event_time, ticker, price FROM price_ticks),
w AS (
  SELECT *, max(event_time) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 10 SECOND AS watermark,
         make_timestamp((epoch_ms(event_time) // 30000) * 30000 * 1000) + INTERVAL 30 SECOND AS window_end
  FROM t
)
SELECT ticker, make_timestamp((epoch_ms(arrival_ts) // 3600000) * 3600000 * 1000) AS period_start, count(*) AS rows,
  count(*) FILTER (WHERE watermark IS NOT NULL AND window_end <= watermark) AS late_rows,
  (count(*) FILTER (WHERE watermark IS NOT NULL AND window_end <= watermark))::DOUBLE / count(*) AS late_rate
FROM w GROUP BY 1, 2
