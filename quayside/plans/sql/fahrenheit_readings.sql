-- Readings with the temperature converted to Fahrenheit.
SELECT reading_id, sensor_id, measurement_time, CAST(temperature AS DOUBLE) * 9 / 5 + 32 AS temperature_f FROM sensor_readings
