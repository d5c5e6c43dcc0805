WITH aged AS (
    SELECT *, row_number() OVER (PARTITION BY code, period ORDER BY date_text DESC) AS age FROM indicator_tables_update
), part_years AS (
    SELECT code, period, date_text FROM aged JOIN active_companies USING (code)
    WHERE period = '연간' AND age <= 2
        AND (substr(date_text, nullif(strpos(date_text, '년'), 0) + 1) = fiscal_month) IS NOT TRUE
)
SELECT
    company_key, period, date_text, pbr, per, roe / 100 AS roe, net_margin / 100 AS net_margin,
    operating_margin / 100 AS operating_margin, eps_separate, eps_controlling, bps, dps, dividend_yield
FROM aged JOIN listing_master USING (code) ANTI JOIN part_years USING (code, period, date_text)
WHERE date_text <> '월'
