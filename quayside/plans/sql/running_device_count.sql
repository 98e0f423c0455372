-- Running count of messages per device type, in topic order.
WITH s AS (
  SELECT DISTINCT topic_partition, record_offset, record_ts,
    CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.device_type') = 'VARCHAR'
         THEN json_extract_string(payload, '$.device_type') END AS device_type
  FROM session_messages
)
SELECT topic_partition, record_offset, device_type,
  row_number() OVER (PARTITION BY device_type ORDER BY record_ts, topic_partition, record_offset) AS running_count
FROM s WHERE device_type IS NOT NULL
