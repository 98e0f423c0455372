-- Telemetry records at or above 50 km/h, once per (shard, seq).
WITH d AS (
  SELECT DISTINCT shard, seq, arrival_ts, COALESCE(TRY_CAST(json_extract_string(payload, '$.velocity') AS DOUBLE), 0) AS velocity,
    CAST(COALESCE(TRY_CAST(json_extract_string(payload, '$.driveId') AS DOUBLE), 0) AS BIGINT) AS drive_id
  FROM telemetry_records WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
)
SELECT drive_id, shard, seq, arrival_ts AS event_ts, velocity FROM d WHERE velocity >= 50
