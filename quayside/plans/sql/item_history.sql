-- Every version of every item, valid until the item's next change.
WITH c AS (
  SELECT DISTINCT shard, seq, approx_creation_ts, event_name, item_keys, new_image FROM item_changes
  WHERE event_name IN ('INSERT', 'MODIFY', 'REMOVE')
),
k AS (
  SELECT *, json_extract_string(item_keys, '$."partition-key".S') AS pk, json_extract_string(item_keys, '$."sort-key".S') AS sk
  FROM c
),
v AS (SELECT *, lead(approx_creation_ts) OVER (PARTITION BY pk, sk ORDER BY approx_creation_ts, seq, shard) AS valid_to FROM k)
SELECT shard, seq, pk AS partition_key, sk AS sort_key, json_extract_string(new_image, '$.fieldOne.S') AS field_one,
  json_extract_string(new_image, '$.fieldTwo.S') AS field_two, approx_creation_ts AS valid_from, valid_to
FROM v WHERE event_name <> 'REMOVE'
