, q AS (
  SELECT chat_id, seq, ts_ms, body.mid AS mid,
    CAST(timezone('Europe/Moscow', make_timestamptz(ts_ms * 1000)) AS DATE) AS day,
    CASE WHEN sender IS NOT NULL AND coalesce(sender.is_bot, false) AND sender.user_id = 90000001 THEN 'sender'
         WHEN sender IS NULL AND coalesce(contains(body.text, 'Клиент') AND contains(body.text, 'Дата')
              AND (contains(body.text, 'Номер счета') OR contains(body.text, 'Номер счёта')), false) THEN 'anon+pattern'
    END AS tag
  FROM chat_messages WHERE body IS NOT NULL
)
SELECT chat_id, mid, seq, day, tag FROM (
  SELECT *, row_number() OVER (PARTITION BY chat_id, mid ORDER BY ts_ms DESC, seq DESC) AS k
  FROM q WHERE tag IS NOT NULL AND day < DATE '2026-04-01'
) WHERE k = 1
