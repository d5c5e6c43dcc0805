WITH unindented AS (
    SELECT *, string_split(@trim(item), chr(160))[-1] AS ending, replace(item, '(', ' (') AS spaced
    FROM usable_cells WHERE feed IN ('ratio', 'invest', 'highlight', 'indicator', 'earnings')
), cleaned AS (
    SELECT feed, code, row_id, fetched_at, CASE feed
        WHEN 'ratio' THEN @trim(undated)
        WHEN 'invest' THEN @trim(spaced)
        WHEN 'highlight' THEN replace(replace(replace(item, '(원)', ''), '(배)', ''), '(%)', '')
        WHEN 'indicator' THEN split_part(item, ' ', 1)
        ELSE item END AS item
    FROM (SELECT *, replace(ending, '(-1Y)', '') AS undated FROM unindented)
)
SELECT
    feed, item, row_number() OVER (PARTITION BY feed ORDER BY min(row_id))::INT AS position,
    min(row_id) AS first_row_id, count(DISTINCT code) AS codes, max(fetched_at) AS last_fetched_at
FROM cleaned GROUP BY feed, item
