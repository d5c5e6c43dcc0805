SELECT
    feed, fetched_at::DATE AS fetch_day, count(*) AS cells, count(value) FILTER (labelled) AS usable_cells,
    count(value) FILTER (labelled) / count(*) AS usable_share, max(fetched_at) AS last_fetched_at
FROM numbered_cells GROUP BY ALL
