SELECT poll_id, feed_id, sheet_id, header, CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT poll_id, feed_id, sheet_id, unnest([CLEAN(x) FOR x IN cells]) AS header FROM grid WHERE row_number = 1)
WHERE header <> ''
GROUP BY poll_id, feed_id, sheet_id, header
HAVING count(*) >= 2
