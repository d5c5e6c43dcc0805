SELECT trade_date, company_key, v.name, close_price, eps, per, bps, pbr, dps, dividend_yield
FROM stream_valuation_files v JOIN tracked_companies USING (code)
