, r AS (
  SELECT s.feed_id, s.row_key, s.signature, q.poll_rank, q.polled_at FROM signed s
  JOIN seq q ON q.feed_id = s.feed_id AND q.poll_id = s.poll_id
),
f AS (
  SELECT *, CASE WHEN lag(poll_rank) OVER w IS NULL OR lag(poll_rank) OVER w <> poll_rank - 1
                      OR lag(signature) OVER w <> signature THEN 1 ELSE 0 END AS start
  FROM r WINDOW w AS (PARTITION BY feed_id, row_key ORDER BY poll_rank)
),
g AS (SELECT *, sum(start) OVER (PARTITION BY feed_id, row_key ORDER BY poll_rank) AS run FROM f),
runs AS (
  SELECT feed_id, row_key, run, min(polled_at) AS valid_from, first(signature ORDER BY poll_rank) AS signature,
         max(poll_rank) AS last_rank, count(*) AS polls
  FROM g GROUP BY feed_id, row_key, run
)
SELECT u.feed_id, u.row_key, u.valid_from, u.signature, q.next_polled_at AS valid_to, CAST(u.polls AS BIGINT) AS polls
FROM runs u JOIN seq q ON q.feed_id = u.feed_id AND q.poll_rank = u.last_rank
