SELECT company_key, trade_date, code, open_price, high_price, low_price, close_price, volume, run_name, fetched_at
FROM price_runs JOIN tracked_companies USING (code)
QUALIFY row_number() OVER (PARTITION BY code, trade_date ORDER BY fetched_at DESC) = 1
