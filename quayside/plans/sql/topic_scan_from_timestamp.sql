-- Session topic values from 2026-05-04 01:00 UTC on.
SELECT payload FROM session_messages WHERE epoch_ms(record_ts) >= 1777856400000
