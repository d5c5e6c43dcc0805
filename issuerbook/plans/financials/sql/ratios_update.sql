WITH cells AS (
    SELECT *, string_split(@trim(item), chr(160))[-1] AS ending FROM usable_cells WHERE feed = 'ratio'
)
SELECT code, basis AS basis_header, period, @trim(ending) AS item, date_text, value, fetched_at FROM cells
QUALIFY row_number() OVER (
    PARTITION BY code, basis, period, @trim(ending), date_text ORDER BY fetched_at DESC, row_id
) = 1
