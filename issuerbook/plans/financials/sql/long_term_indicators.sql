WITH five_year AS (
    SELECT
        company_key,
        any_value(value) FILTER (item = '5년PER') AS per_5y,
        any_value(value) FILTER (item = '5년PBR') AS pbr_5y,
        any_value(value) FILTER (item = '5년ROE') / 100 AS roe_5y,
        any_value(value) FILTER (item = '5년EPS성장률') / 100 AS eps_growth_5y,
        any_value(value) FILTER (item = '5년BPS성장률') / 100 AS bps_growth_5y
    FROM newest_snapshot_values WHERE feed = 'five_year' GROUP BY ALL
), means AS (
    SELECT * FROM (SELECT company_key, period, measure, trimmed_mean FROM trimmed_means)
    PIVOT (any_value(trimmed_mean) FOR measure IN (
        pbr, per, roe, net_margin, operating_margin, eps_separate, eps_controlling, bps
    ))
), latest AS (
    SELECT * EXCLUDE (date_text, dps, dividend_yield) FROM indicator_series
    QUALIFY row_number() OVER (PARTITION BY company_key, period ORDER BY date_text DESC) = 1
)
SELECT
    t.company_key, f.* EXCLUDE (company_key),
    COLUMNS(a.* EXCLUDE (company_key, period)) AS '\0_10q',
    COLUMNS(b.* EXCLUDE (company_key, period)) AS '\0_10y',
    COLUMNS(c.* EXCLUDE (company_key, period)) AS '\0_last_ttm',
    COLUMNS(d.* EXCLUDE (company_key, period)) AS '\0_last_y',
    COLUMNS(e.* EXCLUDE (company_key, period)) AS '\0_last_q'
FROM tracked_companies t
LEFT JOIN five_year f ON f.company_key = t.company_key
LEFT JOIN means a ON a.company_key = t.company_key AND a.period = '연환산'
LEFT JOIN means b ON b.company_key = t.company_key AND b.period = '연간'
LEFT JOIN latest c ON c.company_key = t.company_key AND c.period = '연환산'
LEFT JOIN latest d ON d.company_key = t.company_key AND d.period = '연간'
LEFT JOIN latest e ON e.company_key = t.company_key AND e.period = '분기'
WHERE f.company_key IS NOT NULL OR t.company_key IN (SELECT company_key FROM latest)
