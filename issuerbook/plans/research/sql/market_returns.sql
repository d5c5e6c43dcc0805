SELECT market, trade_date, coalesce(sum(weight * daily_return) / sum(weight), 0) AS market_return
FROM company_returns GROUP BY market, trade_date
