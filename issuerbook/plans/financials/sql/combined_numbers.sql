SELECT * EXCLUDE (industry_companies)
FROM long_term_indicators
JOIN earnings_latest USING (company_key)
JOIN ratio_latest USING (company_key)
JOIN roe_decomposition USING (company_key)
JOIN company_overview USING (company_key)
LEFT JOIN (SELECT portal_industry, industry_per FROM industry_per) USING (portal_industry)
