-- Readings that can enter the NOT NULL file sink; those without a temperature are quarantined.
SELECT sensor_id, temperature, measurement_time AS time FROM sensor_readings WHERE temperature IS NOT NULL
