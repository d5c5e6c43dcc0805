WITH totals AS (
    SELECT
        company_key, CAST(date_trunc('month', trade_date) AS DATE) AS month, max(trade_date) AS trade_date,
        count(*) FILTER (close_price > 0) AS priced_days,
        first(close_price ORDER BY trade_date) FILTER (close_price > 0) AS first_close,
        max(close_price) FILTER (close_price > 0) AS highest_close,
        min(close_price) FILTER (close_price > 0) AS lowest_close,
        last(close_price ORDER BY trade_date) FILTER (close_price > 0) AS last_close,
        last(market_cap ORDER BY trade_date) FILTER (close_price > 0) AS market_cap,
        CAST(sum(volume) AS BIGINT) AS volume, sum(inst_net) AS inst_net, sum(foreign_net) AS foreign_net,
        count(new_high) AS new_high_days
    FROM market_daily_panel
    GROUP BY ALL
)
SELECT totals.*, valuation_date, per, pbr, dividend_yield
FROM totals JOIN market_daily_panel USING (company_key, trade_date)
