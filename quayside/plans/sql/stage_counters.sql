-- Records received and records above the 106 km/h limit, repeats included.
SELECT count(*) AS received, count(*) FILTER (WHERE speed > 106.0 AND NOT isnan(speed)) AS kept FROM speed_records
