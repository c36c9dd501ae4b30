SELECT feed_id, poll_id, row_key, signature, prev_command AS previous_command,
  CASE WHEN prev_command IS NULL THEN 'new' WHEN prev_command = '' THEN 'empty'
       WHEN signature = prev_command OR signature = prev_norm THEN 'same' ELSE 'changed' END AS status
FROM first_rows
