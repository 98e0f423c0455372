-- Rapid acceleration and deceleration: velocity change of 10 km/h or more between consecutive records of a drive.
WITH src AS (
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
)
SELECT drive_id, shard, seq, arrival_ts AS event_ts,
  CASE WHEN delta >= 10 THEN 'RAPID_ACCELERATION' ELSE 'RAPID_DECELERATION' END AS event_type, delta
FROM ord WHERE delta >= 10 OR delta <= -10
