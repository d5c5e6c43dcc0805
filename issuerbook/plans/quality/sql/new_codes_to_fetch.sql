WITH figures AS (
    SELECT unnest(['statement', 'ratio', 'invest', 'earnings', 'indicator']) AS feed, code, company_key, name
    FROM tracked_companies
), texts AS (
    SELECT unnest(['profile', 'explanation', 'description']) AS feed, code, company_key, name FROM tracked_companies
)
SELECT * FROM figures ANTI JOIN fact_cells USING (feed, code)
UNION ALL
SELECT * FROM texts ANTI JOIN company_texts USING (feed, code)
