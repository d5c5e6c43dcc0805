SELECT l.* REPLACE (coalesce(c.new_value, l.fiscal_month) AS fiscal_month)
FROM listing_master l LEFT JOIN corrections c ON c.code = l.code AND c.list_name = 'fix_fiscal_month'
WHERE NOT EXISTS (SELECT 1 FROM code_lists x WHERE x.list_name = 'exclude' AND x.code = l.code)
