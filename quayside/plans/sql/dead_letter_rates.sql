-- Messages, dead-lettered messages and their ratio per minute of message time.
WITH m AS (SELECT DISTINCT * FROM user_messages)
SELECT make_timestamp((epoch_ms(ts) // 60000) * 60000 * 1000) AS minute, count(*) AS messages,
  count(*) FILTER (WHERE message = 'Poison') AS errors,
  (count(*) FILTER (WHERE message = 'Poison'))::DOUBLE / count(*) AS error_rate
FROM m GROUP BY 1
