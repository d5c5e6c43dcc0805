WITH volumes AS (
    SELECT company_key, trade_date, inst_net, foreign_net FROM investor_volume_load JOIN tracked_companies USING (code)
), highs AS (
    SELECT company_key, high_date AS trade_date, max(high_price) AS new_high FROM new_high_history GROUP BY ALL
), days AS (
    SELECT * FROM (SELECT company_key, trade_date, close_price, volume FROM price_history)
    FULL JOIN volumes USING (company_key, trade_date)
    FULL JOIN highs USING (company_key, trade_date)
    FULL JOIN (SELECT company_key, trade_date FROM company_valuations) USING (company_key, trade_date)
)
SELECT
    d.company_key, d.trade_date, l.name, d.close_price, volume, d.close_price * shares AS market_cap,
    inst_net, foreign_net, new_high, v.trade_date AS valuation_date, per, pbr, dividend_yield
FROM days d
JOIN listing_master l ON l.company_key = d.company_key
ASOF LEFT JOIN company_valuations v ON v.company_key = d.company_key AND v.trade_date <= d.trade_date
