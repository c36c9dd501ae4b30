SELECT feed_id, poll_id, sheet_order, sheet_id, sheet_name, month_no FROM month_sel
