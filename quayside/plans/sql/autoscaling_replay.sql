-- Changes of capacity that the alarms would have caused, each at least 360 s after the last.
WITH RECURSIVE p AS (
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
due AS (
  SELECT a.application, period_start, alarm, parallelism_per_kpu AS per,
    row_number() OVER (PARTITION BY a.application ORDER BY period_start) AS k,
    CAST(ceil(parallelism / parallelism_per_kpu) AS INTEGER) AS first
  FROM alarms a JOIN applications p ON a.application = p.application WHERE status = 'RUNNING' AND parallelism IS NOT NULL
),
steps AS (
  SELECT application, CAST(0 AS BIGINT) AS k, CAST(NULL AS TIMESTAMP) AS changed, first AS capacity, first AS new_capacity
  FROM due WHERE k = 1
  UNION ALL
  SELECT application, k, CASE WHEN new_capacity <> capacity THEN period_start ELSE changed END, capacity, new_capacity FROM (
    SELECT d.application, d.k, d.period_start, s.changed, s.new_capacity AS capacity,
      CASE WHEN d.period_start < s.changed + INTERVAL 360 SECOND THEN s.new_capacity
        WHEN alarm = 'SCALE_OUT' AND s.new_capacity < 10 THEN least(s.new_capacity + 2, 10)
        WHEN alarm = 'SCALE_IN' AND s.new_capacity > 1 THEN greatest(s.new_capacity - 2, 1)
        ELSE s.new_capacity END AS new_capacity
    FROM steps s JOIN due d ON d.application = s.application AND d.k = s.k + 1)
)
SELECT s.application, period_start, alarm, capacity, new_capacity, new_capacity * per AS new_parallelism
FROM steps s JOIN due d ON d.application = s.application AND d.k = s.k WHERE capacity <> new_capacity
