WITH cells AS (
    SELECT
        company_key, basis AS basis_header, period, replace(date_text, '(E)', '') AS dated, item,
        contains(date_text, '(E)') AS is_forecast, value, fetched_at, row_id
    FROM usable_cells JOIN listing_master USING (code)
    WHERE feed = 'earnings' AND item IN ('매출액', '영업이익', '당기순이익')
), reports AS (
    SELECT * FROM cells WHERE NOT is_forecast
    QUALIFY row_number() OVER (PARTITION BY company_key, basis_header, period, dated, item ORDER BY fetched_at, row_id) = 1
)
SELECT
    company_key, basis_header, period, dated AS date_text, item, r.value AS actual, f.value AS forecast,
    (r.value - f.value) / nullif(abs(f.value), 0) AS surprise, r.fetched_at AS reported_at
FROM reports r JOIN cells f USING (company_key, basis_header, period, dated, item)
WHERE f.is_forecast AND f.fetched_at < r.fetched_at
QUALIFY row_number() OVER (
    PARTITION BY company_key, basis_header, period, dated, item ORDER BY f.fetched_at DESC, f.row_id
) = 1
