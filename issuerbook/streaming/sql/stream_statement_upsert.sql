SELECT code, basis, period, statement, item_order, item, date_text, value, fetched_at
FROM usable_cells WHERE feed = 'statement'
QUALIFY row_number() OVER (
    PARTITION BY code, basis, period, statement, item_order, item, date_text ORDER BY fetched_at DESC, row_id
) = 1
