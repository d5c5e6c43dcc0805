SELECT company_key, code, name, market FROM listing_master
WHERE code IN (SELECT code FROM code_lists WHERE list_name = 'update')
