WITH aged AS (
    SELECT *, row_number() OVER (PARTITION BY company_key, period ORDER BY date_text DESC) AS age
    FROM indicator_series WHERE period IN ('연환산', '연간')
)
SELECT
    company_key, period, measure, count(*) AS value_count, min(value) AS min_value, max(value) AS max_value,
    list_avg(list(value ORDER BY value)[2:-2]) AS trimmed_mean,
    list_avg((list(value ORDER BY value) FILTER (age <= 10))[2:-2]) AS trimmed_mean_last10
FROM aged
UNPIVOT (value FOR measure IN (pbr, per, roe, net_margin, operating_margin, eps_separate, eps_controlling, bps))
GROUP BY ALL
