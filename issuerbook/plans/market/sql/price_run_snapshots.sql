SELECT DISTINCT
    code, fetched_at, trade_date, run_name, company_key, name, open_price, high_price, low_price, close_price, volume
FROM price_runs JOIN tracked_companies USING (code)
