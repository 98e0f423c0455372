-- Capacity advice for every application: unchanged without an alarm or when not running.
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
),
latest AS (
  SELECT application, alarm FROM (
    SELECT *, row_number() OVER (PARTITION BY application ORDER BY period_start DESC, alarm = 'SCALE_OUT' DESC) AS r
    FROM alarms) WHERE r = 1
),
c AS (
  SELECT a.application, a.status, CASE WHEN a.status = 'RUNNING' THEN l.alarm END AS alarm, a.parallelism_per_kpu AS k,
    CAST(ceil(a.parallelism / a.parallelism_per_kpu) AS INTEGER) AS capacity
  FROM applications a LEFT JOIN latest l ON a.application = l.application
),
n AS (
  SELECT *, CASE WHEN capacity IS NULL THEN NULL WHEN alarm IS NULL THEN capacity
    WHEN alarm = 'SCALE_OUT' THEN CASE WHEN capacity >= 10 THEN capacity ELSE least(capacity * 2, 10) END
    ELSE CASE WHEN capacity <= 1 THEN capacity ELSE greatest(capacity // 2, 1) END END AS new_capacity
  FROM c
)
SELECT application, status, alarm, capacity, CAST(new_capacity AS INTEGER) AS new_capacity,
  CAST(new_capacity * k AS INTEGER) AS new_parallelism FROM n
