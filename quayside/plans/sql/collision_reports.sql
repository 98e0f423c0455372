-- Every collision with the same drive's records of the ten seconds before it.
WITH src AS (SELECT DISTINCT shard, seq, arrival_ts, payload FROM telemetry_records),
dec AS (
  SELECT shard, seq, arrival_ts, payload,
    COALESCE(TRY_CAST(json_extract_string(payload, '$.velocity') AS DOUBLE), 0) AS velocity,
    COALESCE(TRY_CAST(json_extract_string(payload, '$.Brake') AS DOUBLE), 0) AS brake,
    COALESCE(TRY_CAST(json_extract_string(payload, '$.GNSS_x') AS DOUBLE), 0) AS gnss_x,
    COALESCE(TRY_CAST(json_extract_string(payload, '$.GNSS_y') AS DOUBLE), 0) AS gnss_y,
    CAST(COALESCE(TRY_CAST(json_extract_string(payload, '$.driveId') AS DOUBLE), 0) AS BIGINT) AS drive_id,
    CASE WHEN json_type(payload, '$.collision') = 'OBJECT' THEN len(json_keys(payload, '$.collision')) > 0 ELSE false END AS hit
  FROM src WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
)
SELECT c.shard, c.seq, c.drive_id, c.arrival_ts AS event_ts, json_extract_string(c.payload, '$.collision.other_actor') AS other_actor,
  CAST(json_extract_string(c.payload, '$.collision.intensity') AS DOUBLE) AS intensity, c.velocity, c.gnss_x, c.gnss_y,
  count(r.seq) AS records_before, max(r.velocity) AS max_velocity, max(r.brake) AS max_brake
FROM dec c LEFT JOIN dec r ON r.drive_id = c.drive_id AND r.arrival_ts >= c.arrival_ts - INTERVAL 10 SECOND
  AND (r.arrival_ts, r.seq, r.shard) < (c.arrival_ts, c.seq, c.shard)
WHERE c.hit GROUP BY ALL
