SELECT
    company_key, basis, period, date_text,
    avg(value) FILTER (item = '매출액') AS revenue,
    avg(value) FILTER (item = '영업이익') AS operating_profit,
    avg(value) FILTER (item = '당기순이익') AS net_income,
    avg(value) FILTER (item = '자산') AS assets,
    avg(value) FILTER (item = '부채') AS liabilities,
    avg(value) FILTER (item = '자본') AS equity,
    count(*) AS source_rows
FROM statements_update WHERE item IN ('매출액', '영업이익', '당기순이익', '자산', '부채', '자본') GROUP BY ALL
