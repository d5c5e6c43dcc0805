WITH accepted AS (
    SELECT DISTINCT
        trade_date, code, f[3] AS name, fetched_at, line,
        list_transform(f[5:11], lambda x: CASE WHEN x IS NULL OR x = '-' THEN 0 ELSE @number(x) END) AS n
    FROM download_fields
    WHERE folder = 'valuation' AND trade_date IS NOT NULL AND code IS NOT NULL AND f[3] IS NOT NULL
), counted AS (
    SELECT * FROM accepted WHERE list_count(n) = 7
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY trade_date, code, name)
)
SELECT
    trade_date, code, name,
    TRY_CAST(trunc(avg(n[1])) AS BIGINT) AS close_price,
    TRY_CAST(trunc(avg(n[2])) AS BIGINT) AS eps,
    avg(n[3]) AS per,
    TRY_CAST(trunc(avg(n[4])) AS BIGINT) AS bps,
    avg(n[5]) AS pbr,
    TRY_CAST(trunc(avg(n[6])) AS BIGINT) AS dps,
    avg(n[7]) / 100 AS dividend_yield,
    fetched_at, count(*) AS line_count
FROM counted GROUP BY ALL
