SELECT d.feed_id, d.row_key, d.sheet_name, d.row_number, d.sheet_order, f.polled_at AS last_seen_at,
  CASE WHEN d.action = 'send' AND fl.row_key IS NOT NULL THEN coalesce(d.prev_command, '') ELSE d.signature END AS command
FROM first_decisions d JOIN firsts f ON f.feed_id = d.feed_id AND f.poll_id = d.poll_id
LEFT JOIN failed fl ON fl.poll_id = d.poll_id AND fl.row_key = d.row_key
UNION ALL
SELECT feed_id, row_key, sheet_name, row_number, sheet_order, last_seen_at, command FROM watch_state
WHERE feed_id NOT IN (SELECT feed_id FROM firsts)
