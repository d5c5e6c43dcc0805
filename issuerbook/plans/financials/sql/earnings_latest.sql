WITH aged AS (
    SELECT
        company_key, period = '연간' AS annual, flag,
        row_number() OVER (
            PARTITION BY company_key, period = '연간', flag
            ORDER BY date_text DESC, period DESC, fetched_at DESC, basis_header DESC
        ) AS age,
        revenue, operating_profit, net_income, operating_margin, net_margin, roe, eps, per, bps, pbr, dps,
        date_text, basis_header
    FROM earnings_series
), yearly AS (
    SELECT * EXCLUDE (annual) FROM aged WHERE annual
), quarterly AS (
    SELECT * EXCLUDE (annual, dps) FROM aged WHERE NOT annual
), years AS (
    SELECT
        a.company_key,
        COLUMNS(a.* EXCLUDE (company_key, flag, age)) AS '\0_y',
        COLUMNS(b.* EXCLUDE (company_key, flag, age)) AS '\0_ly',
        COLUMNS(c.* EXCLUDE (company_key, flag, age)) AS '\0_y_e'
    FROM yearly a
    LEFT JOIN yearly b ON b.company_key = a.company_key AND b.flag = '실적' AND b.age = 2
    LEFT JOIN yearly c ON c.company_key = a.company_key AND c.flag = '전망' AND c.age = 1
    WHERE a.flag = '실적' AND a.age = 1
), quarters AS (
    SELECT
        a.company_key,
        COLUMNS(a.* EXCLUDE (company_key, flag, age)) AS '\0_q',
        COLUMNS(b.* EXCLUDE (company_key, flag, age)) AS '\0_lq',
        COLUMNS(c.* EXCLUDE (company_key, flag, age)) AS '\0_q_e'
    FROM quarterly a
    LEFT JOIN quarterly b ON b.company_key = a.company_key AND b.flag = '실적' AND b.age = 2
    LEFT JOIN quarterly c ON c.company_key = a.company_key AND c.flag = '전망' AND c.age = 1
    WHERE a.flag = '실적' AND a.age = 1
)
SELECT * FROM years FULL JOIN quarters USING (company_key)
