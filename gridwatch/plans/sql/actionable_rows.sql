SELECT feed_id, poll_id, sheet_id, sheet_name, sheet_order, row_number, row_key, command FROM actionable
