SELECT row_id, company_key, code, l.name, s.industry AS sector, s.main_products AS products
FROM listing_sheets s JOIN listing_master l USING (code)
WHERE sheet = 'sector' AND s.fiscal_month IS NOT NULL
