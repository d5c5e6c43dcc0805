WITH statements AS (
    SELECT company_key, @plain_basis(basis) AS plain, period, replace(date_text, '.', '/') AS dated, avg(revenue) AS amount
    FROM statements_wide WHERE revenue IS NOT NULL AND plain IS NOT NULL GROUP BY ALL
), summaries AS (
    SELECT
        company_key, @plain_basis(basis_header) AS plain, period, replace(date_text, '.', '/') AS dated,
        avg(revenue) AS amount
    FROM earnings_series WHERE flag = '실적' AND revenue IS NOT NULL AND plain IS NOT NULL GROUP BY ALL
)
SELECT
    company_key, plain AS basis, period, dated AS date_text, a.amount AS statement_revenue, b.amount AS summary_revenue,
    CASE
        WHEN b.amount IS NULL THEN 'statement_only'
        WHEN a.amount IS NULL THEN 'summary_only'
        WHEN abs(a.amount - b.amount) <= 0.01 THEN 'match'
        ELSE 'differs'
    END AS status
FROM statements a FULL JOIN summaries b USING (company_key, plain, period, dated)
