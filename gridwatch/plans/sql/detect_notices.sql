SELECT chat_id, seq,
  coalesce(contains(body.text, 'Клиент') AND contains(body.text, 'Дата')
           AND (contains(body.text, 'Номер счета') OR contains(body.text, 'Номер счёта')), false) AS looks_like
FROM chat_messages
