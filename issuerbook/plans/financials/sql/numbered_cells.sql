SELECT
    *, @number(value_text) AS value,
    item IS NOT NULL AND CASE
        WHEN feed = 'statement' THEN basis || period || statement || date_text
        WHEN feed IN ('ratio', 'highlight', 'earnings') THEN basis || period || date_text
        WHEN feed IN ('invest', 'cost') THEN basis || date_text
        WHEN feed = 'indicator' THEN period || date_text
        ELSE ''
    END IS NOT NULL AS labelled
FROM fact_cells
