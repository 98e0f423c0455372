-- Telemetry records whose payload is null, invalid JSON or not an object, once per (shard, seq).
SELECT shard, seq, any_value(arrival_ts) AS arrival_ts,
  CASE WHEN any_value(payload) IS NULL THEN 'null' ELSE 'malformed' END AS reason,
  any_value(payload) AS payload, count(*) AS copies
FROM telemetry_records
WHERE NOT (CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END) OR payload IS NULL
GROUP BY shard, seq
