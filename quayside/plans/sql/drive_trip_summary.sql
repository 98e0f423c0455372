-- Trip report per drive: records, time span, top speed, GNSS distance and driving-event counts.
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
         velocity - lag(velocity) OVER (PARTITION BY drive_id ORDER BY arrival_ts, seq) AS delta,
         sqrt(power(gnss_x - lag(gnss_x) OVER (PARTITION BY drive_id ORDER BY arrival_ts, seq), 2)
            + power(gnss_y - lag(gnss_y) OVER (PARTITION BY drive_id ORDER BY arrival_ts, seq), 2)) AS step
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
  SELECT o.drive_id, o.shard, o.seq, o.arrival_ts AS event_ts, 'IDLE_ENGINE' AS event_type, o.gnss_x, o.gnss_y
  FROM walk w JOIN ord o ON o.drive_id = w.drive_id AND o.rn = w.rn WHERE w.hit
  UNION ALL
  SELECT drive_id, shard, seq, arrival_ts, 'RAPID_ACCELERATION', gnss_x, gnss_y FROM ord WHERE delta >= 10
  UNION ALL
  SELECT drive_id, shard, seq, arrival_ts, 'RAPID_DECELERATION', gnss_x, gnss_y FROM ord WHERE delta <= -10
  UNION ALL
  SELECT drive_id, shard, seq, arrival_ts, 'OVERSPEED', gnss_x, gnss_y FROM ord WHERE velocity >= 50
  UNION ALL
  SELECT drive_id, shard, seq, arrival_ts, 'INVASION', gnss_x, gnss_y FROM ord WHERE invaded
),
trips AS (
  SELECT drive_id, count(*) AS records, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival,
    max(CASE WHEN NOT isnan(velocity) THEN velocity END) AS max_velocity, coalesce(sum(step), 0.0) AS distance
  FROM ord GROUP BY drive_id
),
counts AS (
  SELECT drive_id,
    count(*) FILTER (WHERE event_type = 'IDLE_ENGINE') AS idle_events,
    count(*) FILTER (WHERE event_type IN ('RAPID_ACCELERATION', 'RAPID_DECELERATION')) AS rapid_events,
    count(*) FILTER (WHERE event_type = 'OVERSPEED') AS overspeed_events,
    count(*) FILTER (WHERE event_type = 'INVASION') AS invasion_events
  FROM events GROUP BY drive_id
)
SELECT t.drive_id, records, first_arrival, last_arrival, max_velocity, distance,
  coalesce(idle_events, 0) AS idle_events, coalesce(rapid_events, 0) AS rapid_events,
  coalesce(overspeed_events, 0) AS overspeed_events, coalesce(invasion_events, 0) AS invasion_events
FROM trips t LEFT JOIN counts c ON t.drive_id = c.drive_id
