WITH rewritten AS (
    SELECT *, replace(content, CASE WHEN contains(content, '▷ ') THEN '▷ ' ELSE '▷' END, chr(10) || '▷ ') AS on_lines
    FROM company_texts WHERE feed = 'description' AND label IS NOT NULL
)
SELECT
    company_key, label, code, CASE WHEN contains(content, '▷') THEN @trim(on_lines) ELSE content END AS content,
    as_of_text, fetched_at
FROM rewritten JOIN listing_master USING (code)
QUALIFY row_number() OVER (PARTITION BY code, label ORDER BY fetched_at DESC, row_id) = 1
