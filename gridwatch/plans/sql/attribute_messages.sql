, t AS (
  SELECT chat_id, seq, body.mid AS mid,
    CASE WHEN sender IS NOT NULL AND coalesce(sender.is_bot, false) AND sender.user_id = 90000001 THEN 'sender'
         WHEN sender IS NULL AND coalesce(contains(body.text, 'Клиент') AND contains(body.text, 'Дата')
              AND (contains(body.text, 'Номер счета') OR contains(body.text, 'Номер счёта')), false) THEN 'anon+pattern'
    END AS tag
  FROM chat_messages
)
SELECT chat_id, seq, mid, tag FROM t WHERE tag IS NOT NULL
