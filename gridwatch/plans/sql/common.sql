polls AS (
  SELECT DISTINCT poll_id, feed_id, source_id, polled_at, received_at FROM sheet_polls
),
seq AS (
  SELECT poll_id, feed_id, source_id, polled_at, received_at,
         row_number() OVER w AS poll_rank,
         lag(poll_id) OVER w AS prev_poll_id,
         lead(poll_id) OVER w AS next_poll_id,
         lead(polled_at) OVER w AS next_polled_at
  FROM polls
  WINDOW w AS (PARTITION BY feed_id ORDER BY polled_at, poll_id)
),
malias AS (
  SELECT title_key,
         first(month_no ORDER BY kind) AS month_no,
         first(short_name ORDER BY kind) AS short_name,
         min(kind) AS kind
  FROM (
    SELECT lower(full_name) AS title_key, month_no, short_name, 0 AS kind FROM month_titles
    UNION ALL
    SELECT lower(short_name), month_no, short_name, 1 FROM month_titles
  )
  GROUP BY title_key
),
binds AS (
  SELECT feed_id, source_id, initialized, keys_canonical, sheet_id AS sel_id, sheet_title AS sel_title, chat_id,
         CASE WHEN sheet_id IS NOT NULL THEN 'id'
              WHEN CLEAN(sheet_title) <> '' THEN 'title'
              ELSE 'month' END AS mode
  FROM feed_bindings
),
ptabs AS (
  SELECT * FROM sheet_tabs WHERE poll_id IN (SELECT poll_id FROM polls)
),
named_all AS (
  SELECT t.feed_id, t.poll_id, t.sheet_id, t.sheet_name, t.sheet_index,
         CASE WHEN b.mode = 'id' THEN t.sheet_id = b.sel_id
              ELSE lower(CLEAN(t.sheet_name)) = lower(CLEAN(b.sel_title)) END AS hit
  FROM ptabs t JOIN binds b ON b.feed_id = t.feed_id
  WHERE b.mode <> 'month'
),
named AS (
  SELECT feed_id, poll_id,
         first(sheet_id ORDER BY sheet_index) FILTER (WHERE hit) AS sheet_id,
         first(sheet_name ORDER BY sheet_index) FILTER (WHERE hit) AS sheet_name,
         CASE WHEN count(*) FILTER (WHERE hit) = 0 THEN 'sheet_not_found' END AS error
  FROM named_all
  GROUP BY feed_id, poll_id
),
mtabs AS (
  SELECT t.*, m.month_no, m.kind
  FROM ptabs t LEFT JOIN malias m ON m.title_key = lower(CLEAN(t.sheet_name))
  WHERE t.feed_id NOT IN (SELECT feed_id FROM binds WHERE mode <> 'month')
),
mpick AS (
  SELECT feed_id, poll_id, month_no,
         first(sheet_id ORDER BY kind, sheet_index DESC) AS sheet_id,
         first(sheet_name ORDER BY kind, sheet_index DESC) AS sheet_name
  FROM mtabs WHERE month_no IS NOT NULL
  GROUP BY feed_id, poll_id, month_no
),
mfall AS (
  SELECT feed_id, poll_id, CAST(NULL AS BIGINT) AS month_no,
         first(sheet_id ORDER BY sheet_index) AS sheet_id,
         first(sheet_name ORDER BY sheet_index) AS sheet_name
  FROM mtabs
  GROUP BY feed_id, poll_id
  HAVING count(month_no) = 0
),
month_sel AS (
  SELECT feed_id, poll_id,
         CAST(row_number() OVER (PARTITION BY feed_id, poll_id ORDER BY month_no) - 1 AS BIGINT) AS sheet_order,
         sheet_id, sheet_name, month_no
  FROM mpick
  UNION ALL
  SELECT feed_id, poll_id, CAST(0 AS BIGINT), sheet_id, sheet_name, month_no FROM mfall
),
chosen AS (
  SELECT c.feed_id, c.poll_id, c.sheet_id, c.sheet_name, c.sheet_order,
         coalesce(m.short_name, STRIP(c.sheet_name)) AS canonical_title
  FROM (
    SELECT feed_id, poll_id, sheet_id, sheet_name, CAST(0 AS BIGINT) AS sheet_order FROM named WHERE error IS NULL
    UNION ALL
    SELECT feed_id, poll_id, sheet_id, sheet_name, sheet_order FROM month_sel
  ) c
  LEFT JOIN malias m ON m.title_key = lower(CLEAN(c.sheet_name))
),
grid AS (
  SELECT DISTINCT ON (poll_id, sheet_id, row_number) poll_id, feed_id, sheet_id, row_number, cells
  FROM sheet_cells
),
hdr AS (
  SELECT poll_id, sheet_id, [CLEAN(x) FOR x IN cells] AS h FROM grid WHERE row_number = 1
),
records_all AS (
  SELECT g.poll_id, g.feed_id, g.sheet_id, g.row_number,
         map_from_entries([
           {'k': h.h[i], 'v': CLEAN(g.cells[i])}
           FOR i IN range(1, len(h.h) + 1)
           IF h.h[i] <> '' AND NOT list_contains(h.h[i + 1:], h.h[i])
         ]) AS "values"
  FROM grid g JOIN hdr h ON h.poll_id = g.poll_id AND h.sheet_id = g.sheet_id
  WHERE g.row_number >= 2 AND len([x FOR x IN g.cells IF CLEAN(x) <> '']) > 0
),
records AS (
  SELECT r.feed_id, r.poll_id, r.sheet_id, c.sheet_name, c.sheet_order, r.row_number,
         c.canonical_title || ':' || CAST(r.row_number AS VARCHAR) AS row_key, r."values"
  FROM records_all r
  JOIN chosen c ON c.feed_id = r.feed_id AND c.poll_id = r.poll_id AND c.sheet_id = r.sheet_id
),
actionable AS (
  SELECT feed_id, poll_id, sheet_id, sheet_name, sheet_order, row_number, row_key,
         coalesce("values"['Бухгалтеру в чат'], '') AS command
  FROM records
  WHERE coalesce("values"['Бухгалтеру в чат'], '') <> ''
),
signed AS (
  SELECT a.*, NFKC(command) AS signature, NFKC(CLEAN(NFKC(command))) AS resigned FROM actionable a
),
firsts AS (
  SELECT * FROM seq WHERE poll_rank = 1
),
legacy AS (
  SELECT feed_id FROM binds WHERE keys_canonical = false
),
migr_rows AS (
  SELECT s.*, coalesce(m.short_name, STRIP(s.sheet_name)) || ':' || CAST(s.row_number AS VARCHAR) AS new_key
  FROM watch_state s LEFT JOIN malias m ON m.title_key = lower(CLEAN(s.sheet_name))
  WHERE s.feed_id IN (SELECT feed_id FROM legacy)
),
migr_lag AS (
  SELECT *, lag(command) OVER (PARTITION BY feed_id, new_key ORDER BY sheet_order, row_key) AS prev_cmd,
         row_number() OVER (PARTITION BY feed_id, new_key ORDER BY sheet_order DESC, row_key DESC) AS rn_last
  FROM migr_rows
),
migrated AS (
  SELECT feed_id, new_key AS row_key,
         first(sheet_name ORDER BY rn_last) AS sheet_name,
         first(row_number ORDER BY rn_last) AS row_number,
         first(command ORDER BY rn_last) AS command,
         first(sheet_order ORDER BY rn_last) AS sheet_order,
         first(last_seen_at ORDER BY rn_last) AS last_seen_at,
         CAST(count(*) FILTER (WHERE prev_cmd IS NOT NULL AND prev_cmd <> command) AS BIGINT) AS collisions
  FROM migr_lag
  GROUP BY feed_id, new_key
),
prepared AS (
  SELECT feed_id, row_key, sheet_name, row_number, command, sheet_order, last_seen_at
  FROM watch_state WHERE feed_id NOT IN (SELECT feed_id FROM legacy)
  UNION ALL
  SELECT feed_id, row_key, sheet_name, row_number, command, sheet_order, last_seen_at FROM migrated
),
first_step AS (
  SELECT f.feed_id, f.poll_id, f.polled_at,
         (CLEAN(f.source_id) <> '' AND b.source_id IS NOT NULL AND CLEAN(f.source_id) <> b.source_id) AS rebind,
         coalesce(b.initialized, false) AS meta_init
  FROM firsts f LEFT JOIN binds b ON b.feed_id = f.feed_id
),
first_prev AS (
  SELECT s.feed_id, f.poll_id, s.row_key, s.command AS prev_command, NFKC(CLEAN(s.command)) AS prev_norm
  FROM prepared s JOIN first_step f ON f.feed_id = s.feed_id
  WHERE NOT f.rebind
),
first_rows AS (
  SELECT r.*, p.prev_command, p.prev_norm,
         (NOT fs.rebind AND fs.meta_init) AS initialized
  FROM signed r
  JOIN first_step fs ON fs.feed_id = r.feed_id AND fs.poll_id = r.poll_id
  LEFT JOIN first_prev p ON p.feed_id = r.feed_id AND p.poll_id = r.poll_id AND p.row_key = r.row_key
),
first_gate AS (
  SELECT fs.feed_id, fs.poll_id, (NOT fs.rebind AND fs.meta_init) AS initialized,
         CAST(CASE WHEN (NOT fs.rebind AND fs.meta_init)
                   THEN (SELECT count(*) FROM first_rows r
                         WHERE r.feed_id = fs.feed_id AND r.poll_id = fs.poll_id
                           AND (r.prev_command IS NULL OR r.prev_command = ''))
                   ELSE 0 END AS BIGINT) AS anomalies
  FROM first_step fs
),
first_decisions AS (
  SELECT r.*, g.anomalies,
         (g.initialized AND g.anomalies > 15) AS gate_on,
         CASE WHEN NOT r.initialized THEN 'bootstrap'
              WHEN r.prev_command IS NOT NULL AND (r.signature = r.prev_command OR r.signature = r.prev_norm) THEN 'unchanged'
              WHEN g.initialized AND g.anomalies > 15 AND (r.prev_command IS NULL OR r.prev_command = '') THEN 'catchup'
              ELSE 'send' END AS action
  FROM first_rows r JOIN first_gate g ON g.feed_id = r.feed_id AND g.poll_id = r.poll_id
),
failed AS (
  SELECT poll_id, row_key FROM send_log GROUP BY poll_id, row_key HAVING NOT bool_or(coalesce(ok, false))
)
