-- Sensor partitions and whether a minute has passed since their first row, as of the newest row.
WITH p AS (SELECT sensor_id, min(arrival_ts) AS first_arrival FROM sensor_readings GROUP BY 1)
SELECT sensor_id, first_arrival,
  (SELECT max(arrival_ts) FROM sensor_readings) - first_arrival >= INTERVAL 60 SECOND AS committed
FROM p
