SELECT company_key, @trim(shortened) AS explanation, fetched_at
FROM (SELECT *, replace(content, '동사는', '') AS shortened FROM company_texts) JOIN listing_master USING (code)
WHERE feed = 'explanation'
QUALIFY row_number() OVER (PARTITION BY code ORDER BY fetched_at DESC, row_id) = 1
