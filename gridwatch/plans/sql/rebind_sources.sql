, steps AS (
  SELECT s.feed_id, s.poll_id, CLEAN(s.source_id) AS polled_source,
         coalesce(last_value(CASE WHEN CLEAN(s.source_id) <> '' THEN CLEAN(s.source_id) END IGNORE NULLS)
                    OVER (PARTITION BY s.feed_id ORDER BY s.poll_rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                  b.source_id) AS recorded_before
  FROM seq s LEFT JOIN binds b ON b.feed_id = s.feed_id
)
SELECT feed_id, poll_id, polled_source, recorded_before,
  CASE WHEN polled_source = '' OR polled_source = recorded_before THEN 'none'
       WHEN recorded_before IS NULL THEN 'record' ELSE 'rebind' END AS action
FROM steps
