SELECT feed_id, row_key, sheet_name, row_number, command, sheet_order, last_seen_at, collisions FROM migrated
