SELECT p.feed_id, p.poll_id, p.row_key, p.prev_command AS command
FROM first_prev p
WHERE NOT EXISTS (SELECT 1 FROM first_rows r WHERE r.feed_id = p.feed_id AND r.poll_id = p.poll_id AND r.row_key = p.row_key)
