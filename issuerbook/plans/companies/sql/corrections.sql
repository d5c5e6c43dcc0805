SELECT list_name, code, new_value FROM code_lists WHERE new_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY list_name, code ORDER BY row_id) = 1
