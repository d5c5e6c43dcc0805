WITH representatives AS (
    SELECT portal_industry, code FROM industry_members WHERE portal_industry <> '기타'
    QUALIFY row_number() OVER (PARTITION BY portal_industry ORDER BY first_row_id) = 1
), readings AS (
    SELECT code, value_text FROM fact_cells WHERE feed = 'industry_per'
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY fetched_at DESC, row_id) = 1
)
SELECT portal_industry, code, @number(value_text) AS industry_per FROM representatives LEFT JOIN readings USING (code)
