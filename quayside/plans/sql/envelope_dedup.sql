-- Telemetry envelopes with redelivered copies removed.
SELECT DISTINCT seq, shard, partition_key, arrival_ts, payload FROM telemetry_records
