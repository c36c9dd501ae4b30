SELECT s.feed_id, s.row_key, s.sheet_name, s.row_number, s.command, s.sheet_order, s.last_seen_at,
  coalesce(b.initialized, false) AS initialized
FROM watch_state s LEFT JOIN feed_bindings b ON b.feed_id = s.feed_id
