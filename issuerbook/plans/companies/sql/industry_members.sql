SELECT company_key, group_name AS portal_industry, code, name, min(row_id) AS first_row_id
FROM group_members JOIN listing_master USING (code)
WHERE kind = 'industry' AND group_name IS NOT NULL GROUP BY ALL
