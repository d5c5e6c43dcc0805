SELECT
    company_key, period, r.date_text, basis,
    avg(DISTINCT value) FILTER (item = '부채비율') / 100 AS debt_ratio,
    avg(DISTINCT value) FILTER (item = '영업이익률') / 100 AS operating_margin,
    avg(DISTINCT value) FILTER (item = 'ROE') / 100 AS roe,
    avg(DISTINCT value) FILTER (item = '순이익(연율화)') AS annualized_income,
    avg(DISTINCT value) FILTER (item = '매출액') AS revenue,
    avg(DISTINCT value) FILTER (item = '영업이익') AS operating_profit
FROM dated_ratios r JOIN listing_master USING (code) JOIN main_statement USING (company_key)
WHERE @plain_basis(r.basis_header) = basis AND item IN ('부채비율', '영업이익률', 'ROE', '순이익(연율화)', '매출액', '영업이익')
GROUP BY ALL
