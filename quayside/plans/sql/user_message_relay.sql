-- Every message relayed unchanged through the declared table schema.
SELECT user_name, message, ts FROM user_messages
