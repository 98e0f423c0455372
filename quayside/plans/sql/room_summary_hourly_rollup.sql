-- Hourly room summaries: the samples of all minutes of the hour merged.
WITH t AS (SELECT DISTINCT reading_id, sensor_id, room, temperature, measurement_time, arrival_ts
           FROM sensor_readings WHERE temperature IS NOT NULL),
w AS (
  SELECT *, max(measurement_time) OVER (ORDER BY arrival_ts, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 10 SECOND AS watermark,
         make_timestamp((epoch_ms(measurement_time) // 60000) * 60000 * 1000) AS minute
  FROM t
),
s AS (SELECT * FROM w WHERE watermark IS NULL OR minute + INTERVAL 60 SECOND > watermark)
SELECT room, make_timestamp((epoch_ms(minute) // 3600000) * 3600000 * 1000) AS hour, avg(CAST(temperature AS DOUBLE)) AS temperature,
  count(*) AS sample_count, max(measurement_time) AS last_sample_time
FROM s GROUP BY 1, 2
