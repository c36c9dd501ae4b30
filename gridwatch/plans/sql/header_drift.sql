, h AS (
  SELECT g.feed_id, g.sheet_id, g.poll_id, p.polled_at,
         list_distinct([CLEAN(x) FOR x IN g.cells IF CLEAN(x) <> '']) AS h
  FROM grid g JOIN polls p ON p.poll_id = g.poll_id WHERE g.row_number = 1
),
l AS (
  SELECT *, lag(poll_id) OVER w AS previous_poll_id, lag(h) OVER w AS ph
  FROM h WINDOW w AS (PARTITION BY feed_id, sheet_id ORDER BY polled_at, poll_id)
)
SELECT feed_id, sheet_id, poll_id, previous_poll_id,
  list_sort([x FOR x IN h IF NOT list_contains(ph, x)]) AS added,
  list_sort([x FOR x IN ph IF NOT list_contains(h, x)]) AS removed
FROM l
WHERE previous_poll_id IS NOT NULL
  AND (len([x FOR x IN h IF NOT list_contains(ph, x)]) > 0 OR len([x FOR x IN ph IF NOT list_contains(h, x)]) > 0)
