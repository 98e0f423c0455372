-- First and last busy hour of the day per running application, and its capacities.
WITH s AS (SELECT DISTINCT * FROM app_metrics WHERE metric = 'cpu_utilization' AND value IS NOT NULL AND isfinite(value)),
busy AS (
  SELECT application, (epoch_ms(ts) // 3600000) % 24 AS hour FROM s GROUP BY 1, 2 HAVING avg(value) > 80
),
hours AS (SELECT application, min(hour) AS up, max(hour) AS down FROM busy GROUP BY 1),
a AS (
  SELECT application, CAST(ceil(parallelism / parallelism_per_kpu) AS INTEGER) AS low FROM applications
  WHERE status = 'RUNNING' AND parallelism IS NOT NULL
)
SELECT a.application, CAST(up AS INTEGER) AS scale_up_hour, CAST(down AS INTEGER) AS scale_down_hour, low AS low_kpu,
  CASE WHEN up IS NULL OR low >= 10 THEN low ELSE least(2 * low, 10) END AS high_kpu
FROM a LEFT JOIN hours ON hours.application = a.application
