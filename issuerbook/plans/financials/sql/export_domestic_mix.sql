WITH cells AS (
    SELECT
        *, @plain_basis(basis) AS plain,
        CASE WHEN coalesce(@trim(sales_type), '') = '' THEN product ELSE sales_type END AS kind,
        CASE WHEN coalesce(@trim(value_text), '') = '' THEN '' ELSE value_text END AS shown
    FROM product_cells
    WHERE feed = 'export' AND plain IS NOT NULL AND product IS NOT NULL AND date_text IS NOT NULL
        AND channel IN ('내수', '수출')
), shares AS (
    SELECT
        *, replace(date_text, CASE WHEN contains(date_text, '/') THEN '/' ELSE '.' END, '-') AS dashed,
        CASE WHEN bool_and(shown = '') OVER (PARTITION BY code, fetched_at) THEN 0 ELSE @number(shown) / 100 END AS value
    FROM cells
    QUALIFY row_number() OVER (PARTITION BY code, fetched_at, kind, product, plain, shown ORDER BY date_text DESC, row_id) = 1
), counted AS (
    SELECT * FROM shares WHERE value IS NOT NULL
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY code, plain, dashed, kind, product)
)
SELECT
    company_key, dashed AS date_text, kind AS sales_type, product, plain AS basis,
    avg(value) FILTER (channel = '내수') AS domestic_share,
    avg(value) FILTER (channel = '수출') AS export_share
FROM counted JOIN listing_master USING (code) JOIN main_statement m USING (company_key)
WHERE plain = m.basis GROUP BY ALL
