SELECT company_key, product, code, name, @number(value_text) / 100 AS share, fetched_at
FROM product_cells JOIN listing_master USING (code)
WHERE feed = 'market_share' AND product <> '전체' AND @number(value_text) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code, product ORDER BY fetched_at DESC, row_id) = 1
