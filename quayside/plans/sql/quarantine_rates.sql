-- Per hour of arrival and shard: records (once per shard and seq), undecodable records and their share.
WITH r AS (
  SELECT DISTINCT shard, seq, arrival_ts,
    NOT coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END, false) AS bad
  FROM telemetry_records
)
SELECT make_timestamp((epoch_ms(arrival_ts) // 3600000) * 3600000 * 1000) AS period_start, shard,
  count(*) AS records, count(*) FILTER (WHERE bad) AS undecodable,
  (count(*) FILTER (WHERE bad))::DOUBLE / count(*) AS undecodable_rate
FROM r GROUP BY 1, 2
