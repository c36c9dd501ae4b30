SELECT feed_id, poll_id, row_key, command,
  CASE WHEN ends_with(replace(replace(lower(command), ' ', ''), ',', ''), 'упдксчету') THEN 'upd_to_invoice'
       WHEN starts_with(replace(replace(lower(command), ' ', ''), ',', ''), 'ип')
            AND NOT (contains(lower(command), 'упд') OR contains(lower(command), 'upd')) THEN 'ip_seven'
       WHEN (contains(lower(command), 'упд') OR contains(lower(command), 'upd'))
            AND contains(replace(replace(lower(command), ' ', ''), ',', ''), 'счет')
            AND contains(replace(replace(lower(command), ' ', ''), ',', ''), 'упд') THEN 'full_eight'
       WHEN contains(lower(command), 'упд') OR contains(lower(command), 'upd') THEN 'legacy_upd'
       ELSE 'default' END AS template
FROM actionable
