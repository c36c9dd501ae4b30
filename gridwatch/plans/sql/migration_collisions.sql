SELECT l.feed_id,
  CAST((SELECT count(*) FROM watch_state s WHERE s.feed_id = l.feed_id) AS BIGINT) AS rows_before,
  CAST((SELECT count(*) FROM migrated m WHERE m.feed_id = l.feed_id) AS BIGINT) AS keys_after,
  CAST(coalesce((SELECT sum(collisions) FROM migrated m WHERE m.feed_id = l.feed_id), 0) AS BIGINT) AS collisions
FROM legacy l
