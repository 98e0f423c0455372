-- Average, maximum, minimum, sum and count per application, metric and 60 s period.
SELECT application, metric, make_timestamp((epoch_ms(ts) // 60000) * 60000 * 1000) AS period_start,
  avg(value) AS avg_value, max(value) AS max_value, min(value) AS min_value, sum(value) AS sum_value, count(*) AS samples
FROM (SELECT DISTINCT * FROM app_metrics) WHERE value IS NOT NULL GROUP BY 1, 2, 3
