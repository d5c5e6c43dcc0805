SELECT
    company_key, code, @trim(as_of_text) AS as_of_text, @trim(label) AS headline, @trim(content) AS summary,
    CASE WHEN contains(sector, ' ') THEN substr(sector, strpos(sector, ' ') + 1) ELSE @trim(fics) END AS exchange_sector,
    @trim(fics) AS fics, fetched_at
FROM (SELECT *, coalesce(@trim(kse), @trim(kosdaq)) AS sector FROM company_texts) JOIN listing_master USING (code)
WHERE feed = 'profile'
QUALIFY row_number() OVER (PARTITION BY code ORDER BY fetched_at DESC, row_id) = 1
