SELECT trade_date, company_key, name, measure, value::DOUBLE AS value FROM valuation_update
UNPIVOT INCLUDE NULLS (value FOR measure IN (close_price, eps, per, bps, pbr, dps, dividend_yield))
