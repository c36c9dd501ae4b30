SELECT chat_id, seq, ts_ms, body.mid AS mid FROM chat_messages
WHERE body IS NOT NULL
  AND CAST(timezone('Europe/Moscow', make_timestamptz(ts_ms * 1000)) AS DATE) = DATE '2026-03-16'
