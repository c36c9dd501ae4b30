, lastp AS (SELECT feed_id, poll_id, polled_at FROM seq WHERE next_poll_id IS NULL),
lastsrc AS (
  SELECT feed_id, first(CLEAN(source_id) ORDER BY polled_at DESC, poll_id DESC) AS src
  FROM polls WHERE CLEAN(source_id) <> '' GROUP BY feed_id
),
feeds AS (SELECT feed_id FROM feed_bindings UNION SELECT feed_id FROM polls)
SELECT f.feed_id,
  CASE WHEN l.poll_id IS NOT NULL THEN coalesce(s.src, b.source_id) ELSE b.source_id END AS source_id,
  CASE WHEN l.poll_id IS NOT NULL THEN true ELSE b.initialized END AS initialized,
  CASE WHEN l.poll_id IS NOT NULL THEN true ELSE b.keys_canonical END AS keys_canonical,
  l.poll_id AS last_poll_id, l.polled_at AS last_polled_at
FROM feeds f LEFT JOIN lastp l ON l.feed_id = f.feed_id LEFT JOIN lastsrc s ON s.feed_id = f.feed_id
LEFT JOIN feed_bindings b ON b.feed_id = f.feed_id
