-- Readings bound by position: the Celsius value lands in temperature_f unconverted.
SELECT sensor_id, CAST(temperature AS DOUBLE) AS temperature_f, measurement_time FROM sensor_readings
