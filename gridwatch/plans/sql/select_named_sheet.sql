SELECT feed_id, poll_id, sheet_id, sheet_name, error FROM named
