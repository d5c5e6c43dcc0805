WITH cells AS (
    SELECT * FROM usable_cells
    WHERE feed = 'invest' AND item IN ('EPS(원)', 'BPS(원)', 'PER', 'PBR', 'EV/EBITDA', '배당금(현금)(억원)', '배당성향(현금,%)')
    QUALIFY row_number() OVER (PARTITION BY code, basis, item, date_text ORDER BY fetched_at DESC, row_id) = 1
)
SELECT
    company_key, c.basis AS basis_header, c.date_text, m.basis,
    any_value(value) FILTER (item = 'EPS(원)') AS eps,
    any_value(value) FILTER (item = 'BPS(원)') AS bps,
    any_value(value) FILTER (item = 'PER') AS per,
    any_value(value) FILTER (item = 'PBR') AS pbr,
    any_value(value) FILTER (item = 'EV/EBITDA') AS ev_ebitda,
    any_value(value) FILTER (item = '배당금(현금)(억원)') AS dividends,
    any_value(value) FILTER (item = '배당성향(현금,%)') / 100 AS payout_ratio,
    o.name, o.market, o.industry, o.class1
FROM cells c
JOIN listing_master USING (code)
JOIN main_statement m USING (company_key)
LEFT JOIN company_overview o USING (company_key)
WHERE @plain_basis(c.basis) = m.basis GROUP BY ALL
