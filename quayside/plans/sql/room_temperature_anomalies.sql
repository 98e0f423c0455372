-- Hours in which a room has readings outside its usual range, with their sensors.
WITH r AS (
  SELECT lower(trim(room)) AS room, sensor_id, temperature, date_trunc('hour', measurement_time) AS hour
  FROM (SELECT DISTINCT ON (reading_id) * FROM climate_readings)
  WHERE temperature IS NOT NULL AND temperature NOT IN (-99.99, 9999.99)
),
o AS (SELECT room, temperature, row_number() OVER (PARTITION BY room ORDER BY temperature) AS k, count(*) OVER (PARTITION BY room) AS n FROM r),
q AS (
  SELECT room, min(temperature) FILTER (WHERE 4 * k >= n) AS q1, min(temperature) FILTER (WHERE 4 * k >= 3 * n) AS q3 FROM o GROUP BY 1
),
b AS (SELECT room, q1 - 1.5 * (q3 - q1) AS usual_low, q3 + 1.5 * (q3 - q1) AS usual_high FROM q)
SELECT room, hour, usual_low, usual_high, count(*) AS readings,
  count(*) FILTER (WHERE temperature NOT BETWEEN usual_low AND usual_high) AS outside,
  list_sort(list_distinct(list(sensor_id) FILTER (WHERE temperature NOT BETWEEN usual_low AND usual_high))) AS sensors
FROM r JOIN b USING (room) GROUP BY room, hour, usual_low, usual_high HAVING outside > 0
