SELECT chat_id, CAST(timezone('Europe/Moscow', make_timestamptz(ts_ms * 1000)) AS DATE) AS day,
  CAST(count(*) AS BIGINT) AS messages,
  CAST(count(DISTINCT body.mid) AS BIGINT) AS distinct_mids,
  CAST(count(*) FILTER (WHERE sender IS NOT NULL AND coalesce(sender.is_bot, false) AND sender.user_id = 90000001) AS BIGINT) AS ours,
  CAST(count(*) FILTER (WHERE sender IS NOT NULL AND coalesce(sender.is_bot, false)
                        AND sender.user_id IS DISTINCT FROM 90000001) AS BIGINT) AS other_bots,
  CAST(count(*) FILTER (WHERE sender IS NOT NULL AND NOT coalesce(sender.is_bot, false)) AS BIGINT) AS humans,
  CAST(count(*) FILTER (WHERE sender IS NULL) AS BIGINT) AS anonymous,
  CAST(count(*) FILTER (WHERE body IS NULL) AS BIGINT) AS no_body
FROM chat_messages GROUP BY ALL
