-- Alarms when all 5 of the last 5 CPU periods are above 80 or at most 20.
WITH p AS (
  SELECT application, make_timestamp((epoch_ms(ts) // 60000) * 60000 * 1000) AS period_start, avg(value) AS v
  FROM (SELECT DISTINCT * FROM app_metrics) WHERE value IS NOT NULL AND metric = 'cpu_utilization' GROUP BY 1, 2
),
b AS (
  SELECT application, period_start,
    count(*) FILTER (WHERE v > 80) OVER w AS hi, count(*) FILTER (WHERE v <= 20) OVER w AS lo
  FROM p WINDOW w AS (PARTITION BY application ORDER BY period_start RANGE BETWEEN INTERVAL 240 SECOND PRECEDING AND CURRENT ROW)
),
alarms AS (
  SELECT application, period_start, 'SCALE_OUT' AS alarm, CAST(hi AS INTEGER) AS breaches FROM b WHERE hi >= 5
  UNION ALL
  SELECT application, period_start, 'SCALE_IN', CAST(lo AS INTEGER) FROM b WHERE lo >= 5
)
SELECT * FROM alarms
