, last AS (
  SELECT feed_id, first(poll_id ORDER BY polled_at DESC, poll_id DESC) AS poll_id, max(polled_at) AS polled_at
  FROM polls WHERE polled_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00' GROUP BY feed_id
)
SELECT s.feed_id, s.row_key, s.signature AS command, l.poll_id, l.polled_at
FROM signed s JOIN last l ON l.feed_id = s.feed_id AND l.poll_id = s.poll_id
UNION ALL
SELECT feed_id, row_key, command, CAST(NULL AS BIGINT), CAST(NULL AS TIMESTAMPTZ) FROM watch_state
WHERE feed_id NOT IN (SELECT feed_id FROM last)
