-- Mean temperature per sensor over 10 s windows every 2 s (5 s watermark), in exact cents.
WITH t AS (SELECT DISTINCT reading_id, sensor_id, room, temperature, measurement_time, arrival_ts FROM sensor_readings),
w AS (
  SELECT *, CAST(round(temperature * 100) AS BIGINT) AS cents,
         max(measurement_time) OVER (ORDER BY arrival_ts, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 5 SECOND AS watermark
  FROM t
),
x AS (SELECT sensor_id, cents, watermark, make_timestamp(((epoch_ms(measurement_time) // 2000) * 2000 - k * 2000) * 1000) AS window_start FROM w, range(5) r(k))
SELECT sensor_id, window_start, window_start + INTERVAL 10 SECOND AS window_end,
  CAST(CASE WHEN count(cents) = 0 THEN NULL ELSE CAST(sign(sum(cents)) * ((2 * abs(sum(cents)) + count(cents)) // (2 * count(cents))) AS DECIMAL(18,0)) / 100 END AS DECIMAL(6,2)) AS avg_temperature
FROM x
WHERE watermark IS NULL OR window_start + INTERVAL 10 SECOND > watermark
GROUP BY sensor_id, window_start
