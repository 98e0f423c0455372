-- Telemetry payloads that are JSON objects, decoded; numbers absent or null read as 0, quoted numbers as numbers.
SELECT shard, seq, arrival_ts,
  COALESCE(TRY_CAST(json_extract_string(payload, '$.velocity') AS DOUBLE), 0) AS velocity,
  CAST(COALESCE(TRY_CAST(json_extract_string(payload, '$.driveId') AS DOUBLE), 0) AS BIGINT) AS drive_id,
  COALESCE(TRY_CAST(json_extract_string(payload, '$.GNSS_x') AS DOUBLE), 0) AS gnss_x,
  COALESCE(TRY_CAST(json_extract_string(payload, '$.GNSS_y') AS DOUBLE), 0) AS gnss_y,
  json_extract_string(payload, '$.front_object') AS front_object,
  CAST(json_extract(payload, '$.invasion') AS VARCHAR) AS invasion
FROM telemetry_records
WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
