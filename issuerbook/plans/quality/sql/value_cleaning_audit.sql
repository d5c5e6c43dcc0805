SELECT
    feed,
    CASE
        WHEN labelled AND value IS NOT NULL THEN 'ok'
        WHEN NOT labelled THEN 'no_label'
        WHEN coalesce(@trim(value_text), '') = '' THEN 'blank'
        WHEN @trim(value_text) IN ('-', 'N/A', '(-)') THEN 'placeholder'
        ELSE 'not_number'
    END AS outcome,
    count(*) AS cells, count(DISTINCT code) AS codes,
    min(value) FILTER (labelled) AS min_value, max(value) FILTER (labelled) AS max_value
FROM numbered_cells GROUP BY ALL
