WITH cells AS (
    SELECT * FROM usable_cells WHERE feed = 'highlight'
    QUALIFY row_number() OVER (PARTITION BY code, basis, period, item, date_text ORDER BY fetched_at DESC, row_id) = 1
), cleaned AS (
    SELECT
        company_key, period,
        CASE WHEN contains(c.date_text, '(P)') THEN string_split(c.date_text, chr(10))[-1] ELSE c.date_text END AS marked,
        CASE WHEN contains(c.date_text, '(E)') OR contains(c.date_text, '(P)') THEN '전망' ELSE '실적' END AS flag,
        replace(replace(replace(item, '(원)', ''), '(배)', ''), '(%)', '') AS item,
        CASE WHEN contains(c.item, '%') THEN value / 100 ELSE value END AS value
    FROM cells c JOIN listing_master USING (code) JOIN main_statement m USING (company_key)
    WHERE @plain_basis(c.basis) = m.basis
)
SELECT
    company_key, period, replace(replace(marked, '(E)', ''), '(P)', '') AS date_text, flag,
    avg(value) FILTER (item = '매출액') AS revenue,
    avg(value) FILTER (item = '영업이익') AS operating_profit,
    avg(value) FILTER (item = '부채비율') AS debt_ratio,
    avg(value) FILTER (item = 'ROE') AS roe,
    avg(value) FILTER (item = 'EPS') AS eps,
    avg(value) FILTER (item = 'PER') AS per
FROM cleaned WHERE item IN ('매출액', '영업이익', '부채비율', 'ROE', 'EPS', 'PER') GROUP BY ALL
