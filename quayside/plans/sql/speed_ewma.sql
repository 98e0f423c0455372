-- Moving average of speed after each record, per record id in arrival order, from 0.
WITH RECURSIVE r AS (
  SELECT DISTINCT seq, record_id, arrival_ts, speed FROM speed_records WHERE speed IS NOT NULL AND NOT isnan(speed)
),
o AS (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY arrival_ts, seq) AS rn FROM r),
e AS (
  SELECT record_id, rn, seq, speed, 0.1 * speed AS avg FROM o WHERE rn = 1
  UNION ALL
  SELECT o.record_id, o.rn, o.seq, o.speed, 0.9 * e.avg + 0.1 * o.speed FROM e JOIN o ON o.record_id = e.record_id AND o.rn = e.rn + 1
)
SELECT seq, record_id, speed, avg AS ewma_speed FROM e
