-- Unbroken runs of a vehicle's events with a warning light on.
WITH e AS (
  SELECT *, row_number() OVER w AS k, lead(event_ms) OVER w AS next_ms
  FROM (SELECT DISTINCT ON (event_id) * FROM vehicle_events) WHERE warning_lights IS NOT NULL
  WINDOW w AS (PARTITION BY vin ORDER BY event_ms, event_id)
),
l AS (SELECT DISTINCT vin, event_id, event_ms, next_ms, k, unnest(warning_lights) AS light FROM e),
r AS (SELECT *, k - row_number() OVER (PARTITION BY vin, light ORDER BY k) AS run FROM l WHERE light IS NOT NULL)
SELECT vin, light, arg_min(event_id, k) AS first_event_id, min(event_ms) AS on_ms, max(event_ms) AS last_on_ms,
  arg_max(struct_pack(x := next_ms), k).x AS off_ms, count(*) AS events
FROM r GROUP BY vin, light, run
