SELECT command, NFKC(command) AS signature, CAST(count(*) AS BIGINT) AS rows
FROM actionable GROUP BY command HAVING NFKC(command) <> command
