SELECT feed_id, poll_id AS from_poll_id, next_poll_id AS to_poll_id, polled_at AS from_at, next_polled_at AS to_at,
  CAST(floor((epoch_us(next_polled_at) - epoch_us(polled_at)) / 1000000) AS BIGINT) AS gap_seconds
FROM seq
WHERE next_poll_id IS NOT NULL AND epoch_us(next_polled_at) - epoch_us(polled_at) > CAST(6 * 3600 AS BIGINT) * 1000000
