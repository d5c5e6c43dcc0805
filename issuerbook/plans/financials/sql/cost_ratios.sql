WITH cells AS (
    SELECT
        *, @plain_basis(basis) AS plain,
        replace(date_text, CASE WHEN contains(date_text, '/') THEN '/' ELSE '.' END, '-') AS dashed
    FROM usable_cells WHERE feed = 'cost' AND item IN ('매출원가율', '판관비율')
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY code, plain, dashed)
)
SELECT
    company_key, dashed AS date_text, plain AS basis,
    avg(value) FILTER (item = '매출원가율') / 100 AS cogs_ratio,
    avg(value) FILTER (item = '판관비율') / 100 AS sga_ratio
FROM cells JOIN listing_master USING (code) JOIN main_statement m USING (company_key)
WHERE plain = m.basis GROUP BY ALL
