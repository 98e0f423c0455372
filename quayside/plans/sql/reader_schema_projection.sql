-- Trades of versions 1-3 read by field name with the version-1 reader schema.
SELECT json_extract_string(payload, '$.tradeId') AS trade_id,
  json_extract_string(payload, '$.accountNr') AS account_nr,
  make_timestamp(TRY_CAST(json_extract_string(payload, '$.executionTime') AS BIGINT) * 1000) AS execution_time,
  json_extract_string(payload, '$.buySell') AS buy_sell,
  json_extract_string(payload, '$.symbol') AS symbol,
  TRY_CAST(json_extract_string(payload, '$.price') AS DECIMAL(8,2)) AS price,
  TRY_CAST(json_extract_string(payload, '$.shares') AS INTEGER) AS shares
FROM trade_messages
WHERE schema_id IN (1, 2, 3) AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
