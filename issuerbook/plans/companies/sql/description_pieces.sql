WITH split AS (
    SELECT *, unnest(string_split(content, '▷')) AS raw, generate_subscripts(string_split(content, '▷'), 1) AS nth
    FROM company_descriptions WHERE label IN ('주요제품', '원재료')
)
SELECT s.company_key, label, (nth - 1)::INT AS piece_no, code, name, as_of_text, @trim(raw) AS piece
FROM split s JOIN listing_master USING (code) WHERE length(raw) >= 2
