WITH topics AS (
    SELECT
        company_key,
        any_value(content) FILTER (label = '사업환경') AS environment,
        any_value(content) FILTER (label = '경기변동') AS cyclicality,
        any_value(content) FILTER (label = '주요제품') AS product_detail,
        any_value(content) FILTER (label = '원재료') AS raw_materials,
        any_value(content) FILTER (label = '실적변수') AS earnings_drivers,
        any_value(content) FILTER (label = '재무리스크') AS financial_risk,
        any_value(content) FILTER (label = '신규사업') AS new_business
    FROM company_descriptions
    WHERE label IN ('사업환경', '경기변동', '주요제품', '원재료', '실적변수', '재무리스크', '신규사업')
    GROUP BY company_key HAVING count(*) = 7
)
SELECT
    m.* EXCLUDE (as_of_text, corp_code, industry_code, shares, capital, par_value, currency),
    class1, class2, class3, class4, class5, t.* EXCLUDE (company_key), industry_companies, note AS class_note
FROM company_master m
JOIN standard_classification USING (company_key)
LEFT JOIN topics t USING (company_key)
LEFT JOIN companies_per_industry USING (industry)
LEFT JOIN industry_classes ON code5 = m.class_code
