, ids AS (SELECT poll_id, feed_id FROM sheet_polls UNION SELECT poll_id, feed_id FROM sheet_tabs
          UNION SELECT poll_id, feed_id FROM sheet_cells),
m AS (SELECT poll_id, count(*) AS n FROM sheet_polls GROUP BY 1),
t AS (SELECT poll_id, count(DISTINCT sheet_id) AS n FROM sheet_tabs GROUP BY 1),
d AS (SELECT poll_id, count(*) FILTER (WHERE row_number >= 2) AS n FROM grid GROUP BY 1)
SELECT i.poll_id, min(i.feed_id) AS feed_id,
  CAST(coalesce(max(m.n), 0) AS BIGINT) AS manifest_rows, CAST(coalesce(max(t.n), 0) AS BIGINT) AS tabs,
  CAST(coalesce(max(d.n), 0) AS BIGINT) AS data_rows,
  CASE WHEN coalesce(max(m.n), 0) = 0 THEN 'incomplete' WHEN coalesce(max(d.n), 0) = 0 THEN 'empty' ELSE 'complete' END AS status
FROM ids i LEFT JOIN m USING (poll_id) LEFT JOIN t USING (poll_id) LEFT JOIN d USING (poll_id)
GROUP BY i.poll_id
