, latest AS (SELECT feed_id, poll_id FROM seq WHERE next_poll_id IS NULL),
inv AS (
  SELECT r.feed_id, r.poll_id, r.row_key,
    coalesce(nullif(r."values"['Номер счета'], ''), nullif(r."values"['Номер счёта'], ''), nullif(r."values"['№ счета'], ''),
             nullif(r."values"['№ Счета'], ''), nullif(r."values"['Счет №'], ''), '') AS invoice
  FROM records r JOIN latest l ON l.feed_id = r.feed_id AND l.poll_id = r.poll_id
  WHERE coalesce(r."values"['Бухгалтеру в чат'], '') <> ''
)
SELECT feed_id, invoice, min(poll_id) AS poll_id, CAST(count(*) AS BIGINT) AS rows, list_sort(list(row_key)) AS row_keys
FROM inv WHERE invoice <> '' GROUP BY feed_id, invoice HAVING count(*) >= 2
