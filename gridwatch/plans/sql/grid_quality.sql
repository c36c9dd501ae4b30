, raw AS (SELECT poll_id, sheet_id, count(*) AS raw_rows FROM sheet_cells GROUP BY ALL),
w AS (SELECT poll_id, sheet_id, len(cells) AS hw FROM grid WHERE row_number = 1)
SELECT g.poll_id, first(g.feed_id) AS feed_id, CAST(coalesce(max(w.hw), 0) AS BIGINT) AS header_cells,
  CAST(count(*) FILTER (WHERE g.row_number >= 2) AS BIGINT) AS data_rows,
  CAST(count(*) FILTER (WHERE g.row_number >= 2 AND len([x FOR x IN g.cells IF CLEAN(x) <> '']) = 0) AS BIGINT) AS blank_rows,
  CAST(count(*) FILTER (WHERE g.row_number >= 2 AND len(g.cells) < coalesce(w.hw, 0)) AS BIGINT) AS short_rows,
  CAST(count(*) FILTER (WHERE g.row_number >= 2 AND len(g.cells) > coalesce(w.hw, 0)) AS BIGINT) AS long_rows,
  CAST(coalesce(sum(CASE WHEN g.row_number >= 2 THEN len([x FOR x IN g.cells IF x IS NULL]) ELSE 0 END), 0) AS BIGINT) AS null_cells,
  CAST(max(r.raw_rows) - count(*) AS BIGINT) AS repeated_rows,
  g.sheet_id
FROM grid g LEFT JOIN w ON w.poll_id = g.poll_id AND w.sheet_id = g.sheet_id
JOIN raw r ON r.poll_id = g.poll_id AND r.sheet_id = g.sheet_id
GROUP BY g.poll_id, g.sheet_id
