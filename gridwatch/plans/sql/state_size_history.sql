, after_ AS (SELECT DISTINCT feed_id, poll_id, row_key FROM actionable),
before_ AS (
  SELECT DISTINCT s.feed_id, f.poll_id, s.row_key FROM watch_state s JOIN firsts f ON f.feed_id = s.feed_id
  UNION ALL
  SELECT a.feed_id, q.next_poll_id, a.row_key FROM after_ a JOIN seq q ON q.feed_id = a.feed_id AND q.poll_id = a.poll_id
  WHERE q.next_poll_id IS NOT NULL
),
j AS (
  SELECT coalesce(a.feed_id, b.feed_id) AS feed_id, coalesce(a.poll_id, b.poll_id) AS poll_id,
         a.row_key IS NOT NULL AS in_after, b.row_key IS NOT NULL AS in_before
  FROM after_ a FULL JOIN before_ b ON a.feed_id = b.feed_id AND a.poll_id = b.poll_id AND a.row_key = b.row_key
),
c AS (
  SELECT feed_id, poll_id, count(*) FILTER (WHERE in_before) AS kb, count(*) FILTER (WHERE in_after) AS ka,
         count(*) FILTER (WHERE in_after AND NOT in_before) AS ad, count(*) FILTER (WHERE in_before AND NOT in_after) AS rm
  FROM j GROUP BY ALL
)
SELECT q.feed_id, q.poll_id, q.polled_at, CAST(coalesce(c.kb, 0) AS BIGINT) AS keys_before,
  CAST(coalesce(c.ka, 0) AS BIGINT) AS keys_after, CAST(coalesce(c.ad, 0) AS BIGINT) AS added,
  CAST(coalesce(c.rm, 0) AS BIGINT) AS removed
FROM seq q LEFT JOIN c ON c.feed_id = q.feed_id AND c.poll_id = q.poll_id
