, s AS (SELECT feed_id, poll_id, sheet_name || ':' || CAST(row_number AS VARCHAR) || ':' || signature AS s FROM signed),
agg AS (SELECT feed_id, poll_id, count(*) AS n, string_agg(s, '|' ORDER BY encode(s)) AS body FROM s GROUP BY ALL)
SELECT p.feed_id, p.poll_id, CAST(coalesce(a.n, 0) AS BIGINT) AS rows,
  substr(sha256(coalesce(a.body, '')), 1, 12) AS fingerprint
FROM polls p LEFT JOIN agg a ON a.feed_id = p.feed_id AND a.poll_id = p.poll_id
