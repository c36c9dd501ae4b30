SELECT feed_id, poll_id, row_key, command, signature FROM signed
