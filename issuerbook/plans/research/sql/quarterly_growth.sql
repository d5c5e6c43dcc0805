WITH quarters AS (
    SELECT company_key, s.date_text, revenue, TRY_CAST(s.date_text[:4] AS INT) * 12 + TRY_CAST(s.date_text[6:] AS INT) AS nth
    FROM statements_wide s JOIN main_statement m USING (company_key)
    WHERE period = '분기' AND s.basis IN ('연결', '별도') AND @plain_basis(s.basis) = m.basis AND revenue IS NOT NULL
        AND regexp_full_match(s.date_text, '[0-9]{4}/(0[1-9]|1[0-2])')
)
SELECT
    q.company_key, q.date_text, q.revenue, d.revenue AS revenue_year_ago,
    CASE WHEN d.revenue > 0 THEN q.revenue / d.revenue END AS growth_factor,
    q.revenue + a.revenue + b.revenue + c.revenue AS trailing_revenue
FROM quarters q
LEFT JOIN quarters a ON a.company_key = q.company_key AND a.nth = q.nth - 3
LEFT JOIN quarters b ON b.company_key = q.company_key AND b.nth = q.nth - 6
LEFT JOIN quarters c ON c.company_key = q.company_key AND c.nth = q.nth - 9
LEFT JOIN quarters d ON d.company_key = q.company_key AND d.nth = q.nth - 12
