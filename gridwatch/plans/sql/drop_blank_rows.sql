SELECT poll_id, feed_id, sheet_id, row_number, cells FROM grid
WHERE row_number = 1 OR len([x FOR x IN cells IF CLEAN(x) <> '']) > 0
