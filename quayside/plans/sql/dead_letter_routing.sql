-- Every message with its output: ERROR when the text is exactly 'Poison', otherwise SUCCESS.
SELECT message_id, user_name, message, ts, a_number,
  CASE WHEN message = 'Poison' THEN 'ERROR' ELSE 'SUCCESS' END AS outcome
FROM user_messages
