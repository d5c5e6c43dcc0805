WITH kept AS (
    SELECT *, replace(item, '(-1Y)', '') AS unmarked FROM ratios_update
    WHERE value <> 0 AND regexp_full_match(date_text, '[0-9]{4}/[0-9]{2}')
)
SELECT code, basis_header, period, item, date_text, value FROM kept WHERE item = unmarked
UNION ALL
SELECT
    code, basis_header, period, @trim(unmarked),
    printf('%04d', TRY_CAST(date_text[:4] AS INT) - 1) || date_text[5:], value
FROM kept WHERE item <> unmarked
