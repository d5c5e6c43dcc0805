SELECT row_id, company_key, g.code, name, coalesce(new_value, group_name) AS theme, group_note AS theme_note, note
FROM group_members g
JOIN listing_master l ON l.code = g.code
LEFT JOIN corrections c ON c.code = g.code AND c.list_name = 'fix_theme'
WHERE kind = 'theme'
