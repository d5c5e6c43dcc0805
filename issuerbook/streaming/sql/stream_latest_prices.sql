SELECT code, trade_date, close_price, volume, run_name, fetched_at FROM price_runs WHERE close_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code ORDER BY trade_date DESC, fetched_at DESC) = 1
