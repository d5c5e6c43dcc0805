WITH first_industries AS (
    SELECT * FROM industry_members QUALIFY row_number() OVER (PARTITION BY company_key ORDER BY first_row_id) = 1
)
SELECT
    company_key, a.code, a.name, a.market, industry, main_products, listed_on, a.fiscal_month, region,
    portal_industry, themes, explanation, coalesce(corp_name, a.name) AS corp_name, class_code, class_level,
    exchange_sector, fics, headline, summary, as_of_text, corp_code, industry_code, shares, capital, par_value, currency
FROM active_companies a
LEFT JOIN first_industries USING (company_key)
LEFT JOIN themes_per_company USING (company_key)
LEFT JOIN company_explanations USING (company_key)
LEFT JOIN first_corporations USING (company_key)
LEFT JOIN company_profiles USING (company_key)
