, steps AS (
  SELECT s.feed_id, s.poll_id, s.poll_rank, s.next_poll_id, s.polled_at, coalesce(b.initialized, false) AS meta_init,
         CLEAN(s.source_id) AS polled_source,
         coalesce(last_value(CASE WHEN CLEAN(s.source_id) <> '' THEN CLEAN(s.source_id) END IGNORE NULLS)
                    OVER (PARTITION BY s.feed_id ORDER BY s.poll_rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                  b.source_id) AS recorded_before
  FROM seq s LEFT JOIN binds b ON b.feed_id = s.feed_id
),
steps2 AS (
  SELECT *, (polled_source <> '' AND polled_source IS DISTINCT FROM recorded_before AND recorded_before IS NOT NULL) AS rebind
  FROM steps
),
prev AS (
  SELECT p.feed_id, p.poll_id, p.row_key, p.prev_command, p.prev_norm FROM first_prev p
  JOIN steps2 st ON st.feed_id = p.feed_id AND st.poll_id = p.poll_id WHERE NOT st.rebind
  UNION ALL
  SELECT r.feed_id, st.next_poll_id, r.row_key, r.signature, r.resigned
  FROM signed r JOIN steps2 st ON st.feed_id = r.feed_id AND st.poll_id = r.poll_id
  JOIN steps2 nx ON nx.feed_id = st.feed_id AND nx.poll_id = st.next_poll_id
  WHERE NOT nx.rebind
),
rows_ AS (
  SELECT r.feed_id, r.poll_id, r.sheet_id, r.row_number, r.row_key, r.signature, st.polled_at, p.prev_command, p.prev_norm,
         CASE WHEN st.rebind THEN false WHEN st.poll_rank = 1 THEN st.meta_init ELSE true END AS initialized
  FROM signed r JOIN steps2 st ON st.feed_id = r.feed_id AND st.poll_id = r.poll_id
  LEFT JOIN prev p ON p.feed_id = r.feed_id AND p.poll_id = r.poll_id AND p.row_key = r.row_key
),
gate AS (
  SELECT feed_id, poll_id, count(*) FILTER (WHERE prev_command IS NULL OR prev_command = '') AS missing
  FROM rows_ GROUP BY ALL
),
dec AS (
  SELECT r.*,
    CASE WHEN NOT r.initialized THEN 'bootstrap'
         WHEN r.prev_command IS NOT NULL AND (r.signature = r.prev_command OR r.signature = r.prev_norm) THEN 'unchanged'
         WHEN r.initialized AND g.missing > 15 AND (r.prev_command IS NULL OR r.prev_command = '') THEN 'catchup'
         ELSE 'send' END AS action
  FROM rows_ r JOIN gate g ON g.feed_id = r.feed_id AND g.poll_id = r.poll_id
)
SELECT d.feed_id, coalesce(nullif(rc."values"['Менеджер'], ''), '') AS manager,
  CAST(date_trunc('month', CAST(timezone('UTC', d.polled_at) AS DATE)) AS DATE) AS month,
  CAST(count(*) AS BIGINT) AS notices, CAST(count(DISTINCT d.row_key) AS BIGINT) AS rows_keys
FROM dec d JOIN records rc ON rc.feed_id = d.feed_id AND rc.poll_id = d.poll_id AND rc.sheet_id = d.sheet_id
  AND rc.row_number = d.row_number
WHERE d.action = 'send'
GROUP BY ALL
