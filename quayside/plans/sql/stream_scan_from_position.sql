-- Telemetry envelopes that arrived at or after 2026-05-04 01:00:00 UTC.
SELECT seq, shard, partition_key, arrival_ts, payload FROM telemetry_records
WHERE arrival_ts >= TIMESTAMPTZ '2026-05-04 01:00:00+00'
