, s AS (SELECT feed_id, poll_id, sheet_name || ':' || CAST(row_number AS VARCHAR) || ':' || signature AS s FROM signed),
agg AS (SELECT feed_id, poll_id, count(*) AS n,
               sum(CAST(CAST(('0x' || substr(sha256(s), 1, 15)) AS BIGINT) AS DECIMAL(38, 0))) AS digest
        FROM s GROUP BY ALL)
SELECT p.feed_id, p.poll_id, CAST(coalesce(a.n, 0) AS BIGINT) AS rows,
  CAST(coalesce(a.digest, 0) AS DECIMAL(38, 0)) AS digest
FROM polls p LEFT JOIN agg a ON a.feed_id = p.feed_id AND a.poll_id = p.poll_id
