-- Count and final moving average (0.9 * avg + 0.1 * speed, from 0) before and after the 106 km/h filter.
WITH RECURSIVE r AS (SELECT DISTINCT seq, arrival_ts, speed FROM speed_records),
b AS (SELECT speed, row_number() OVER (ORDER BY arrival_ts, seq) AS rn FROM r WHERE speed IS NOT NULL AND NOT isnan(speed)),
a AS (SELECT speed, row_number() OVER (ORDER BY arrival_ts, seq) AS rn FROM r WHERE speed > 106.0 AND NOT isnan(speed)),
eb AS (SELECT 0 AS rn, 0.0::DOUBLE AS avg UNION ALL SELECT b.rn, 0.9 * eb.avg + 0.1 * b.speed FROM eb JOIN b ON b.rn = eb.rn + 1),
ea AS (SELECT 0 AS rn, 0.0::DOUBLE AS avg UNION ALL SELECT a.rn, 0.9 * ea.avg + 0.1 * a.speed FROM ea JOIN a ON a.rn = ea.rn + 1)
SELECT 'before' AS stage, (SELECT count(*) FROM r) AS records, (SELECT avg FROM eb ORDER BY rn DESC LIMIT 1) AS ewma_speed
UNION ALL
SELECT 'after', (SELECT count(*) FROM a), (SELECT avg FROM ea ORDER BY rn DESC LIMIT 1)
