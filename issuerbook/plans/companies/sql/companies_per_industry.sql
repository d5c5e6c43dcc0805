SELECT industry, count(*) AS company_count, string_agg(name, ', ' ORDER BY filing_row) AS industry_companies
FROM active_companies
JOIN (SELECT code, min(row_id) AS filing_row FROM listing_sheets WHERE sheet = 'filing' GROUP BY code) USING (code)
WHERE industry IS NOT NULL GROUP BY industry
