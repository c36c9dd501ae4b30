SELECT c.feed_id, c.poll_id, c.sheet_id, c.sheet_name, c.sheet_order, g.row_number, g.cells
FROM grid g JOIN chosen c ON c.feed_id = g.feed_id AND c.poll_id = g.poll_id AND c.sheet_id = g.sheet_id
