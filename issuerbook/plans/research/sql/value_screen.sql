SELECT
    company_key, name, portal_industry, per_r, industry_per, roe_r, per_r / industry_per AS to_industry,
    CASE WHEN per_10y > 1e-9 THEN per_r / per_10y END AS to_history,
    (rank() OVER (PARTITION BY portal_industry ORDER BY per_r))::INT AS industry_rank
FROM combined_numbers WHERE per_r > 0 AND industry_per > 0
