, vocab AS (SELECT DISTINCT replace(lower(CLEAN(label)), ',', '') AS lookup FROM command_vocab)
SELECT command, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT feed_id) AS BIGINT) AS feeds
FROM actionable
WHERE replace(lower(CLEAN(command)), ',', '') NOT IN (SELECT lookup FROM vocab)
GROUP BY command
