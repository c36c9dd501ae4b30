SELECT poll_id, feed_id, sheet_id, row_number, "values" FROM records_all
