SELECT * FROM valuation_update QUALIFY row_number() OVER (PARTITION BY company_key, trade_date ORDER BY name) = 1
