-- Idle events per drive with the anchor they were measured from (recursive walk over each drive's records).
WITH RECURSIVE src AS (
  SELECT DISTINCT shard, seq, arrival_ts, payload FROM telemetry_records
),
obj AS (
  SELECT * FROM src
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
),
dec AS (
  SELECT shard, seq, arrival_ts,
    COALESCE(TRY_CAST(json_extract_string(payload, '$.velocity') AS DOUBLE), 0) AS velocity,
    CAST(COALESCE(TRY_CAST(json_extract_string(payload, '$.driveId') AS DOUBLE), 0) AS BIGINT) AS drive_id,
    COALESCE(TRY_CAST(json_extract_string(payload, '$.GNSS_x') AS DOUBLE), 0) AS gnss_x,
    COALESCE(TRY_CAST(json_extract_string(payload, '$.GNSS_y') AS DOUBLE), 0) AS gnss_y,
    CASE json_type(payload, '$.invasion')
      WHEN 'ARRAY' THEN json_array_length(payload, '$.invasion') > 0
      WHEN 'OBJECT' THEN len(json_keys(payload, '$.invasion')) > 0
      ELSE false END AS invaded
  FROM obj
),
ord AS (
  SELECT *, row_number() OVER (PARTITION BY drive_id ORDER BY arrival_ts, seq) AS rn,
         velocity - lag(velocity) OVER (PARTITION BY drive_id ORDER BY arrival_ts, seq) AS delta
  FROM dec
),
walk AS (
  SELECT drive_id, rn, CASE WHEN velocity = 0 THEN epoch_ms(arrival_ts) END AS anchor, false AS hit
  FROM ord WHERE rn = 1
  UNION ALL
  SELECT o.drive_id, o.rn,
    CASE WHEN o.velocity <> 0 THEN NULL
         WHEN w.anchor IS NULL THEN epoch_ms(o.arrival_ts)
         WHEN epoch_ms(o.arrival_ts) - w.anchor >= 10000 THEN epoch_ms(o.arrival_ts)
         ELSE w.anchor END,
    o.velocity = 0 AND w.anchor IS NOT NULL AND epoch_ms(o.arrival_ts) - w.anchor >= 10000
  FROM walk w JOIN ord o ON o.drive_id = w.drive_id AND o.rn = w.rn + 1
),
events AS (
  SELECT o.drive_id, o.shard, o.seq, o.arrival_ts AS event_ts, make_timestamp(p.anchor * 1000) AS anchor_ts
  FROM walk w JOIN ord o ON o.drive_id = w.drive_id AND o.rn = w.rn
  JOIN walk p ON p.drive_id = w.drive_id AND p.rn = w.rn - 1
  WHERE w.hit
)
SELECT drive_id, shard, seq, event_ts, anchor_ts FROM events
