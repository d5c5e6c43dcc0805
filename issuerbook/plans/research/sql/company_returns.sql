SELECT
    company_key, market, trade_date, close_price, close_price / lag(close_price) OVER so_far - 1 AS daily_return,
    CASE WHEN shares > 0 THEN shares * lag(close_price) OVER so_far END AS weight,
    1 - close_price / max(close_price) OVER so_far AS drawdown
FROM split_adjusted_prices JOIN listing_master USING (company_key)
WHERE close_price > 0 AND isfinite(close_price)
WINDOW so_far AS (PARTITION BY company_key ORDER BY trade_date)
