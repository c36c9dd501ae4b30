SELECT p.feed_id, p.poll_id, p.polled_at, p.received_at, CAST(count(*) AS BIGINT) AS overtaken_by
FROM polls p JOIN polls q ON q.feed_id = p.feed_id AND q.poll_id <> p.poll_id
  AND q.polled_at > p.polled_at AND q.received_at < p.received_at
GROUP BY p.feed_id, p.poll_id, p.polled_at, p.received_at
