WITH latest AS (
    SELECT *, @number(value_text) AS value FROM product_cells WHERE feed = 'sales_mix'
    QUALIFY date_text = max(date_text) OVER (PARTITION BY code, fetched_at)
), above_subtotal AS (
    SELECT * FROM latest WHERE product IS NOT NULL AND value IS NOT NULL
    QUALIFY coalesce(line_no < min(line_no) FILTER (product = '기타(계)') OVER (PARTITION BY code, fetched_at), true)
)
SELECT company_key, product, code, name, value / 100 AS share, date_text AS as_of_text
FROM above_subtotal JOIN listing_master USING (code)
QUALIFY row_number() OVER (PARTITION BY code, product ORDER BY fetched_at DESC, row_id) = 1
