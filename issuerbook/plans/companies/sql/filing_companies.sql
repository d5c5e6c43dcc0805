SELECT
    corp_code, company_key, code, corp_name,
    CASE corp_cls WHEN 'Y' THEN 'KOSPI' WHEN 'K' THEN 'KOSDAQ' WHEN 'N' THEN '코넥스' END AS market,
    jurir_no, bizr_no, adres AS address, induty_code AS class_code,
    CASE length(induty_code) WHEN 3 THEN '소분류' WHEN 4 THEN '세분류' WHEN 5 THEN '세세분류' END AS class_level,
    est_dt AS founded, acc_mt AS fiscal_month
FROM filings JOIN listing_master ON stock_code = code
WHERE status = '000' AND corp_cls IS DISTINCT FROM 'E'
