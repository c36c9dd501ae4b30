SELECT feed_id, poll_id, sheet_id, row_number,
  coalesce(nullif("values"['Номер счета'], ''), nullif("values"['Номер счёта'], ''), nullif("values"['№ счета'], ''),
           nullif("values"['№ Счета'], ''), nullif("values"['Счет №'], ''), '') AS invoice,
  coalesce(nullif("values"['Дата'], ''), '') AS date,
  coalesce(nullif("values"['Клиент'], ''), nullif("values"['Заказчик'], ''), '') AS client,
  coalesce(nullif("values"['Менеджер'], ''), '') AS manager,
  coalesce(nullif("values"['Наименование услуги'], ''), nullif("values"['Транспорт'], ''), '') AS service,
  coalesce(nullif("values"['Маршрут'], ''), nullif("values"['Адрес доставки'], ''), '') AS route,
  coalesce(nullif("values"['Адрес доставки'], ''), '') AS address,
  coalesce(nullif("values"['Услуга/товар'], ''), nullif("values"['Услуга товар'], ''), '') AS goods,
  coalesce(nullif("values"['Цена клиенту'], ''), nullif("values"['Цена Клиенту'], ''), '') AS price,
  coalesce(nullif("values"['Кол-во'], ''), nullif("values"['Количество'], ''), '') AS quantity,
  coalesce(nullif("values"['ед. изм.'], ''), nullif("values"['Единица измерения'], ''), '') AS unit,
  coalesce(nullif("values"['Сумма клиенту'], ''), '') AS total
FROM records
