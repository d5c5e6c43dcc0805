WITH spellings AS (
    SELECT
        feed, date_text, count(*) AS cells,
        replace(replace(string_split(@trim(date_text), chr(10))[-1], '(E)', ''), '(P)', '') AS unmarked
    FROM fact_cells WHERE date_text IS NOT NULL GROUP BY feed, date_text
), parsed AS (
    SELECT
        *, @trim(unmarked) AS bare,
        CASE
            WHEN regexp_full_match(bare, '[0-9]{4}[-/.][0-9]{2}') THEN [bare[1:4], bare[6:7]]
            WHEN regexp_full_match(bare, '[0-9]{2}년[0-9]{2}월') THEN ['20' || bare[1:2], bare[4:5]]
        END::INT[] AS parts
    FROM spellings
)
SELECT
    feed, date_text,
    CASE WHEN parts[1] > 0 AND parts[2] BETWEEN 1 AND 12 THEN last_day(make_date(parts[1], parts[2], 1)) END AS period_end,
    CASE WHEN contains(date_text, '(E)') THEN 'E' WHEN contains(date_text, '(P)') THEN 'P' END AS mark,
    cells
FROM parsed
