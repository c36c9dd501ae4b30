SELECT feed_id, poll_id, row_key,
  CAST(row_number() OVER (PARTITION BY feed_id, poll_id ORDER BY sheet_order, row_number) AS BIGINT) AS seq
FROM first_decisions WHERE action = 'send'
