SELECT company_key, code, name, string_agg(theme, ', ' ORDER BY row_id) AS themes, count(*) AS theme_count
FROM theme_members WHERE theme IS NOT NULL GROUP BY ALL
