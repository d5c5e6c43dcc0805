WITH codes AS (
    SELECT 'fact_cells' AS source, code FROM fact_cells
    UNION ALL SELECT 'product_cells' AS source, code FROM product_cells
    UNION ALL SELECT 'company_texts' AS source, code FROM company_texts
    UNION ALL SELECT 'group_members' AS source, code FROM group_members
    UNION ALL SELECT 'price_runs' AS source, code FROM price_runs
    UNION ALL SELECT 'code_lists' AS source, code FROM code_lists
)
SELECT
    source, code,
    CASE
        WHEN code IN (SELECT code FROM listing_sheets WHERE sheet IN ('KOSPI', 'KOSDAQ')) THEN 'no_filing_row'
        WHEN code IN (SELECT code FROM listing_sheets WHERE sheet = 'filing') THEN 'no_exchange_row'
        ELSE 'unknown'
    END AS reason,
    count(*) AS row_count
FROM codes ANTI JOIN listing_master USING (code) WHERE code IS NOT NULL GROUP BY source, code
