WITH aged AS (
    SELECT * EXCLUDE (date_text), row_number() OVER (PARTITION BY company_key, period ORDER BY date_text DESC) AS age
    FROM ratio_series WHERE period IN ('분기', '연간')
)
SELECT
    company_key, basis,
    max(COLUMNS(* EXCLUDE (company_key, basis, period, age))) FILTER (period = '분기' AND age = 1) AS '\0_quarter',
    max(COLUMNS(* EXCLUDE (company_key, basis, period, age))) FILTER (period = '분기' AND age = 5) AS '\0_year_ago',
    max(COLUMNS(* EXCLUDE (company_key, basis, period, age))) FILTER (period = '연간' AND age = 1) AS '\0_ytd',
    max(COLUMNS(* EXCLUDE (company_key, basis, period, age))) FILTER (period = '연간' AND age = 2) AS '\0_annual'
FROM aged GROUP BY company_key, basis
