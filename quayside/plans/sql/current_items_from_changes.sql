-- Current state of every item after applying its changes in change order.
WITH c AS (
  SELECT DISTINCT shard, seq, approx_creation_ts, event_name, item_keys, new_image FROM item_changes
  WHERE event_name IN ('INSERT', 'MODIFY', 'REMOVE')
),
k AS (
  SELECT *, json_extract_string(item_keys, '$."partition-key".S') AS pk, json_extract_string(item_keys, '$."sort-key".S') AS sk
  FROM c
),
l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pk, sk ORDER BY approx_creation_ts DESC, seq DESC) AS r FROM k)
  WHERE r = 1
)
SELECT pk AS partition_key, sk AS sort_key, json_extract_string(new_image, '$.fieldOne.S') AS field_one,
  json_extract_string(new_image, '$.fieldTwo.S') AS field_two, approx_creation_ts AS last_change, seq AS last_seq
FROM l WHERE event_name <> 'REMOVE'
