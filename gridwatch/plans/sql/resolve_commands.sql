, vocab AS (
  SELECT replace(lower(CLEAN(label)), ',', '') AS lookup, first(label_id ORDER BY label_id) AS label_id,
         first(label ORDER BY label_id) AS label
  FROM command_vocab GROUP BY 1
)
SELECT c.command, v.label_id, v.label, coalesce(v.label, c.command) AS canonical
FROM (SELECT DISTINCT command FROM actionable) c
LEFT JOIN vocab v ON v.lookup = replace(lower(CLEAN(c.command)), ',', '')
