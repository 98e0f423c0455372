-- Every telemetry payload, unchanged.
SELECT payload FROM telemetry_records
