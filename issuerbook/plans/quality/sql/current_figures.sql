SELECT 'statement' AS feed, code, basis, period, statement, item_order, item, date_text, value, fetched_at
FROM statements_update
UNION ALL
SELECT 'ratio', code, basis_header, period, NULL, NULL, item, date_text, value, fetched_at FROM ratios_update
UNION ALL
SELECT feed, code, basis, if(feed = 'highlight', period, NULL), NULL, NULL, item, date_text, value, fetched_at
FROM usable_cells WHERE feed IN ('invest', 'highlight')
QUALIFY row_number() OVER (
    PARTITION BY feed, code, basis, if(feed = 'highlight', period, NULL), item, date_text
    ORDER BY fetched_at DESC, row_id
) = 1
