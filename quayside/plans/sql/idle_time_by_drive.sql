-- Seconds spent idling per drive and hour: from each zero-velocity record to the drive's next record, split at full hours.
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
         velocity - lag(velocity) OVER (PARTITION BY drive_id ORDER BY arrival_ts, seq) AS delta,
         lag(velocity) OVER (PARTITION BY drive_id ORDER BY arrival_ts, seq) AS prev_velocity,
         lag(arrival_ts) OVER (PARTITION BY drive_id ORDER BY arrival_ts, seq) AS prev_ts
  FROM dec
),
idle AS (
  SELECT drive_id, epoch_ms(prev_ts) AS since, epoch_ms(arrival_ts) AS until FROM ord WHERE prev_velocity = 0
),
parts AS (
  SELECT *, unnest(generate_series(since // 3600000, greatest(since, until - 1) // 3600000)) * 3600000 AS start FROM idle
)
SELECT drive_id, make_timestamp(start * 1000) AS hour,
  sum((least(until, start + 3600000) - greatest(since, start)) / 1000.0) AS idle_seconds, count(*) AS idle_intervals
FROM parts GROUP BY 1, 2
