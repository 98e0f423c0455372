-- One single-sample temperature series per distinct reading with a temperature.
WITH r AS (SELECT DISTINCT reading_id, sensor_id, room, temperature, measurement_time FROM sensor_readings WHERE temperature IS NOT NULL)
SELECT 'temperature' AS metric, MAP {'roomId': room, 'sensorId': CAST(sensor_id AS VARCHAR)} AS labels,
  epoch_ms(measurement_time) AS ts_ms, CAST(temperature AS DOUBLE) AS value, reading_id
FROM r
