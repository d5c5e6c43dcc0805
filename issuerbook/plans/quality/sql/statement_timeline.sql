WITH fetches AS (
    SELECT * FROM usable_cells WHERE feed = 'statement'
    QUALIFY row_id = min(row_id) OVER (PARTITION BY code, basis, period, statement, item_order, item, date_text, fetched_at)
)
SELECT
    *,
    lag(value) OVER (PARTITION BY code, basis, period, statement, item_order, item, date_text ORDER BY fetched_at) AS previous
FROM fetches
