SELECT
    code, basis_header, period, item, date_text, count(DISTINCT value) AS value_count,
    min(value) AS min_value, max(value) AS max_value, avg(DISTINCT value) AS mean_value
FROM dated_ratios GROUP BY ALL HAVING value_count > 1
