-- Positions per account and symbol, valued at the latest usable price.
WITH m AS (
  SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS obj FROM (SELECT DISTINCT * FROM trade_messages)
),
d AS (
  SELECT shard, seq, schema_id, payload FROM m
  WHERE obj AND schema_id IN (1, 2, 3)
    AND json_type(payload, '$.tradeId') = 'VARCHAR' AND json_type(payload, '$.accountNr') = 'VARCHAR'
    AND json_type(payload, '$.executionTime') IN ('UBIGINT', 'BIGINT')
    AND json_type(payload, '$.buySell') = 'VARCHAR' AND json_extract_string(payload, '$.buySell') IN ('BUY', 'SELL')
    AND json_type(payload, '$.symbol') = 'VARCHAR'
    AND json_type(payload, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
    AND json_type(payload, '$.shares') IN ('UBIGINT', 'BIGINT')
    AND (schema_id < 2 OR json_type(payload, '$.venue') IS NULL OR json_type(payload, '$.venue') IN ('VARCHAR', 'NULL'))
    AND (schema_id < 3 OR json_type(payload, '$.fees') IS NULL OR json_type(payload, '$.fees') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL'))
),
t AS (
  SELECT shard, seq, schema_id,
    json_extract_string(payload, '$.tradeId') AS trade_id,
    json_extract_string(payload, '$.accountNr') AS account_nr,
    make_timestamp(CAST(json_extract_string(payload, '$.executionTime') AS BIGINT) * 1000) AS execution_time,
    json_extract_string(payload, '$.buySell') AS buy_sell,
    json_extract_string(payload, '$.symbol') AS symbol,
    CAST(json_extract_string(payload, '$.price') AS DECIMAL(8,2)) AS price,
    CAST(json_extract_string(payload, '$.shares') AS INTEGER) AS shares,
    CASE WHEN schema_id >= 2 THEN json_extract_string(payload, '$.venue') END AS venue,
    CASE WHEN schema_id = 3 THEN coalesce(CAST(json_extract_string(payload, '$.fees') AS DOUBLE), 0.0) ELSE 0.0 END AS fees
  FROM d
),
ticks AS (
  SELECT DISTINCT shard, seq, ticker, event_time, price, volume FROM price_ticks WHERE price > 0 AND isfinite(price)
),
latest AS (SELECT ticker, arg_max(price, (event_time, seq, shard)) AS last_price FROM ticks GROUP BY 1),
held AS (
  SELECT account_nr, symbol, CAST(coalesce(sum(shares) FILTER (WHERE buy_sell = 'BUY'), 0) AS BIGINT) AS bought,
    CAST(coalesce(sum(shares) FILTER (WHERE buy_sell = 'SELL'), 0) AS BIGINT) AS sold,
    sum(CAST(price AS DECIMAL(18,2)) * shares * CASE WHEN buy_sell = 'SELL' THEN 1 ELSE -1 END) AS cash
  FROM t GROUP BY 1, 2
)
SELECT account_nr, symbol, bought, sold, bought - sold AS position, cash, last_price, (bought - sold) * last_price AS market_value
FROM held LEFT JOIN latest ON ticker = symbol
