SELECT
    company_key, market, count(daily_return) AS days, stddev_samp(daily_return) AS volatility,
    CASE WHEN var_samp(market_return) FILTER (daily_return IS NOT NULL) >= 1e-12
        THEN regr_slope(daily_return, market_return) END AS beta,
    max(drawdown) AS max_drawdown
FROM company_returns JOIN market_returns USING (market, trade_date)
GROUP BY company_key, market
