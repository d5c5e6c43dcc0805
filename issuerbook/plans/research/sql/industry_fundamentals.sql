WITH quarters AS (
    SELECT g.*, s.operating_profit, [class1, class2, class3, class4, class5] AS classes
    FROM quarterly_growth g
    JOIN main_statement m ON m.company_key = g.company_key
    JOIN statements_wide s
        ON s.company_key = g.company_key AND s.date_text = g.date_text AND s.period = '분기'
        AND s.basis IN ('연결', '별도') AND @plain_basis(s.basis) = m.basis
    LEFT JOIN standard_classification c ON c.company_key = g.company_key
    WHERE g.revenue > 0
), members AS (
    SELECT *, CASE WHEN level = 0 THEN 'all' ELSE array_to_string(classes[:level], ' > ') END AS class_path
    FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5]) AS level FROM quarters)
    WHERE level = 0 OR classes[level] IS NOT NULL
), shares AS (
    SELECT *, revenue / sum(revenue) OVER (PARTITION BY level, class_path, date_text) AS share FROM members
)
SELECT
    level, class_path, date_text, count(*) AS companies, sum(revenue) AS revenue,
    sum(operating_profit) / sum(revenue) FILTER (operating_profit IS NOT NULL) AS operating_margin,
    median(operating_profit / revenue) AS median_margin,
    sum(revenue) FILTER (revenue_year_ago > 0) / sum(revenue_year_ago) FILTER (revenue_year_ago > 0) AS growth_factor,
    sum(share * share) AS concentration, first(company_key ORDER BY revenue DESC, company_key) AS leader
FROM shares GROUP BY level, class_path, date_text
