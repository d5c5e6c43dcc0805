WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1),
        lambda field: nullif(
            CASE WHEN regexp_full_match(field, '"([^"]|"")*"') THEN replace(field[2:-2], '""', '"') ELSE field END, ''
        )
    ) AS f
    FROM download_lines WHERE line_no > 0 AND folder IN ('volume', 'valuation', 'high')
), checked AS (
    SELECT
        *, f[CASE folder WHEN 'high' THEN 8 ELSE 1 END] AS day,
        regexp_full_match(line || ',', '(("[^"]*"|[^",])*,)*')
            AND len(f) = CASE folder WHEN 'volume' THEN 10 WHEN 'valuation' THEN 13 ELSE 9 END AS well_formed
    FROM split
)
SELECT
    *,
    CASE WHEN well_formed AND regexp_full_match(day, '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND day >= '0001'
        THEN TRY_CAST(day AS DATE) END AS trade_date,
    CASE folder
        WHEN 'volume' THEN nullif(regexp_extract(file_name, '^A([^_]+)_', 1), '')
        WHEN 'valuation' THEN f[2]
        ELSE f[1]
    END AS code
FROM checked
