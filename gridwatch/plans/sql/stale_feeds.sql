, latest AS (SELECT feed_id, max(polled_at) AS last_polled_at FROM polls GROUP BY 1)
SELECT b.feed_id, l.last_polled_at, l.last_polled_at IS NULL AS never_polled
FROM feed_bindings b LEFT JOIN latest l ON l.feed_id = b.feed_id
WHERE l.last_polled_at IS NULL OR l.last_polled_at < TIMESTAMPTZ '2026-04-28 00:00:00+00'
