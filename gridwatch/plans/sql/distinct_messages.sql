, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY chat_id ORDER BY ts_ms DESC, seq DESC) AS rank FROM chat_messages
),
q AS (
  SELECT chat_id, seq, ts_ms, rank, body.mid AS mid,
    CASE WHEN sender IS NOT NULL AND coalesce(sender.is_bot, false) AND sender.user_id = 90000001 THEN 'sender'
         WHEN sender IS NULL AND coalesce(contains(body.text, 'Клиент') AND contains(body.text, 'Дата')
              AND (contains(body.text, 'Номер счета') OR contains(body.text, 'Номер счёта')), false) THEN 'anon+pattern'
    END AS tag
  FROM ranked
  WHERE rank <= 100 AND body IS NOT NULL
    AND CAST(timezone('Europe/Moscow', make_timestamptz(ts_ms * 1000)) AS DATE) = DATE '2026-03-16'
)
SELECT chat_id, mid, seq, ts_ms, tag FROM (
  SELECT *, row_number() OVER (PARTITION BY chat_id, mid ORDER BY rank) AS k FROM q WHERE tag IS NOT NULL
) WHERE k = 1
