, latest AS (SELECT feed_id, poll_id FROM seq WHERE next_poll_id IS NULL),
r AS (
  SELECT a.feed_id,
    CASE WHEN ends_with(replace(replace(lower(command), ' ', ''), ',', ''), 'упдксчету') THEN 'upd_to_invoice'
         WHEN starts_with(replace(replace(lower(command), ' ', ''), ',', ''), 'ип')
              AND NOT (contains(lower(command), 'упд') OR contains(lower(command), 'upd')) THEN 'ip_seven'
         WHEN (contains(lower(command), 'упд') OR contains(lower(command), 'upd'))
              AND contains(replace(replace(lower(command), ' ', ''), ',', ''), 'счет')
              AND contains(replace(replace(lower(command), ' ', ''), ',', ''), 'упд') THEN 'full_eight'
         WHEN contains(lower(command), 'упд') OR contains(lower(command), 'upd') THEN 'legacy_upd'
         ELSE 'default' END AS template
  FROM actionable a JOIN latest l ON l.feed_id = a.feed_id AND l.poll_id = a.poll_id
)
SELECT feed_id, template, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY feed_id) AS share
FROM r GROUP BY feed_id, template
