-- Per vehicle and 10 s arrival window: events, per-key sum divided by all events (truncated), distinct warnings.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM vehicle_events),
w AS (SELECT *, (epoch_ms(arrival_ts) // 10000) * 10000 AS ws FROM e),
c AS (SELECT vin, ws, count(*) AS events FROM w GROUP BY 1, 2),
kv AS (SELECT vin, ws, unnest(map_keys(sensor_data)) AS k, unnest(map_values(sensor_data)) AS v FROM w),
s AS (SELECT vin, ws, k, sum(v) AS total FROM kv GROUP BY 1, 2, 3),
a AS (
  SELECT s.vin, s.ws, map_from_entries(list(struct_pack(k := s.k, v := CAST(trunc(s.total / c.events) AS BIGINT)))) AS m
  FROM s JOIN c ON s.vin = c.vin AND s.ws = c.ws GROUP BY 1, 2
),
l AS (
  SELECT vin, ws, count(DISTINCT light) AS dw
  FROM (SELECT vin, ws, unnest(list_append(coalesce(warning_lights, []), NULL)) AS light FROM w) GROUP BY 1, 2
)
SELECT c.vin, c.ws + 9999 AS window_ms, c.events, coalesce(a.m, MAP {}) AS average_sensor_data,
  CAST(coalesce(l.dw, 0) AS INTEGER) AS distinct_warnings
FROM c LEFT JOIN a ON a.vin = c.vin AND a.ws = c.ws LEFT JOIN l ON l.vin = c.vin AND l.ws = c.ws
