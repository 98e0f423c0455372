-- Telemetry records whose invasion is a non-empty JSON array or object, once per (shard, seq).
WITH d AS (
  SELECT DISTINCT shard, seq, arrival_ts, CAST(COALESCE(TRY_CAST(json_extract_string(payload, '$.driveId') AS DOUBLE), 0) AS BIGINT) AS drive_id,
    CASE CASE WHEN json_valid(payload) THEN json_type(payload, '$.invasion') END
      WHEN 'ARRAY' THEN json_array_length(payload, '$.invasion') > 0
      WHEN 'OBJECT' THEN len(json_keys(payload, '$.invasion')) > 0
      ELSE false END AS invaded
  FROM telemetry_records WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
)
SELECT drive_id, shard, seq, arrival_ts AS event_ts FROM d WHERE invaded
