SELECT
    fetched_at::DATE AS fetch_day, count(*) FILTER (previous IS NULL) AS inserted,
    count(*) FILTER (previous <> value) AS changed, count(*) FILTER (previous = value) AS unchanged
FROM statement_timeline GROUP BY ALL
