SELECT feed_id, poll_id, row_key,
  CASE WHEN coalesce("values"['Бухгалтеру в чат'], '') = '' THEN 'blank_command' END AS error
FROM records WHERE map_contains("values", 'Бухгалтеру в чат')
