, log AS (SELECT DISTINCT * FROM send_log)
SELECT poll_id, row_key, min(feed_id) AS feed_id, CAST(count(DISTINCT attempt) AS BIGINT) AS attempts,
  bool_or(coalesce(ok, false)) AS delivered, min(attempted_at) AS first_attempt_at, max(attempted_at) AS last_attempt_at,
  CASE WHEN bool_or(coalesce(ok, false)) THEN NULL
       ELSE first(error ORDER BY attempt DESC, attempted_at DESC, error ASC NULLS LAST) END AS last_error
FROM log GROUP BY poll_id, row_key
