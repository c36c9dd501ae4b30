SELECT t.feed_id, t.sheet_name, coalesce(m.short_name, STRIP(t.sheet_name)) AS canonical_title, m.month_no
FROM (SELECT DISTINCT feed_id, sheet_name FROM sheet_tabs) t
LEFT JOIN malias m ON m.title_key = lower(CLEAN(t.sheet_name))
