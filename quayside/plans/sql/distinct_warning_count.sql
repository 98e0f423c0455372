-- Distinct warning lights per vehicle and 10 s arrival-time window.
WITH w AS (
  SELECT vin, make_timestamp((epoch_ms(arrival_ts) // 10000) * 10000 * 1000) AS window_start,
    unnest(list_append(coalesce(warning_lights, []), NULL)) AS light
  FROM vehicle_events
)
SELECT vin, window_start, CAST(count(DISTINCT light) AS INTEGER) AS distinct_warnings FROM w GROUP BY 1, 2
