SELECT poll_id, feed_id, sheet_id, row_number, [CLEAN(x) FOR x IN cells] AS cells FROM grid
