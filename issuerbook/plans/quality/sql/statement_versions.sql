SELECT
    code, basis, period, statement, item_order, item, date_text, (row_number() OVER figure)::INT AS version_no,
    value, fetched_at AS valid_from, lead(fetched_at) OVER figure AS valid_to
FROM statement_timeline WHERE value IS DISTINCT FROM previous
WINDOW figure AS (PARTITION BY code, basis, period, statement, item_order, item, date_text ORDER BY fetched_at)
