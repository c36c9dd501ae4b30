SELECT feed_id, poll_id, row_key, signature, prev_command AS previous_command, action FROM first_decisions
