WITH cells AS (
    SELECT
        company_key, basis AS basis_header, period, replace(date_text, '(E)', '') AS date_text,
        CASE WHEN contains(date_text, '(E)') THEN '전망' ELSE '실적' END AS flag, fetched_at, item, value
    FROM usable_cells JOIN tracked_companies USING (code)
    WHERE feed = 'earnings' AND item IN (
        '매출액', '영업이익', '당기순이익', '영업이익률', '순이익률', 'ROE(지배주주)', '부채비율', '당좌비율',
        '유보율', 'EPS(원)', 'PER(배)', 'BPS(원)', 'PBR(배)', '주당배당금(원)', '시가배당률(%)', '배당성향(%)'
    )
), counted AS (
    SELECT * FROM cells
    QUALIFY rank() OVER (PARTITION BY company_key, basis_header, period, date_text ORDER BY fetched_at DESC, flag = '전망') = 1
)
SELECT
    company_key, basis_header, period, date_text, flag, fetched_at,
    avg(value) FILTER (item = '매출액') AS revenue,
    avg(value) FILTER (item = '영업이익') AS operating_profit,
    avg(value) FILTER (item = '당기순이익') AS net_income,
    avg(value) FILTER (item = '영업이익률') / 100 AS operating_margin,
    avg(value) FILTER (item = '순이익률') / 100 AS net_margin,
    avg(value) FILTER (item = 'ROE(지배주주)') / 100 AS roe,
    avg(value) FILTER (item = '부채비율') / 100 AS debt_ratio,
    avg(value) FILTER (item = '당좌비율') / 100 AS quick_ratio,
    avg(value) FILTER (item = '유보율') / 100 AS reserve_ratio,
    avg(value) FILTER (item = 'EPS(원)') AS eps,
    avg(value) FILTER (item = 'PER(배)') AS per,
    avg(value) FILTER (item = 'BPS(원)') AS bps,
    avg(value) FILTER (item = 'PBR(배)') AS pbr,
    avg(value) FILTER (item = '주당배당금(원)') AS dps,
    avg(value) FILTER (item = '시가배당률(%)') / 100 AS dividend_yield,
    avg(value) FILTER (item = '배당성향(%)') / 100 AS payout_ratio,
    name, market, industry
FROM counted LEFT JOIN active_companies USING (company_key) GROUP BY ALL
