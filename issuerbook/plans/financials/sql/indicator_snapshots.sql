WITH cells AS (
    SELECT * FROM fact_cells WHERE feed IN ('five_year', 'summary') AND item IS NOT NULL
), parts AS (
    SELECT *, unnest(['ROE', 'ROS', 'S/A', 'A/E']) AS part, unnest(regexp_split_to_array(value_text, '=')[:1]
        || string_split(split_part(value_text, '=', 2), '*')) AS raw
    FROM cells
    WHERE item = 'ROE = ROS * S/A * A/E' AND regexp_full_match(value_text, '[^=]*=[^=*]*[*][^=*]*[*][^=*]*')
), texts AS (
    SELECT row_id, item, feed, code, fetched_at, value_text AS shown FROM cells WHERE item <> 'ROE = ROS * S/A * A/E'
    UNION ALL
    SELECT
        row_id, part, feed, code, fetched_at,
        CASE WHEN part = 'ROE' THEN raw ELSE regexp_replace(regexp_replace(@trim(raw), '^[(]', ''), '[)]$', '') END
    FROM parts
), unmarked AS (
    SELECT *, replace(replace(shown, '(-)', ''), 'N/A', '') AS bare FROM texts
)
SELECT row_id, item, feed, code, fetched_at::DATE AS snapshot, fetched_at, @number(bare) AS value
FROM unmarked WHERE value IS NOT NULL
