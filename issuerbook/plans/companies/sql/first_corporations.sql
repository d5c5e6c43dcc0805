SELECT * FROM filing_companies QUALIFY row_number() OVER (PARTITION BY company_key ORDER BY corp_code) = 1
