WITH based AS (
    SELECT
        e.company_key, basis_header, date_text, item, period, market,
        CASE WHEN actual > forecast THEN 'beat' WHEN actual = forecast THEN 'met' ELSE 'miss' END AS outcome,
        max(trade_date) AS base_date, arg_max(close_price, trade_date) AS base_price
    FROM earnings_surprise e
    JOIN company_returns p
        ON p.company_key = e.company_key AND trade_date BETWEEN reported_at::DATE - 7 AND reported_at::DATE - 1
    GROUP BY ALL
), followed AS (
    SELECT
        b.*, trade_date, close_price / base_price AS growth,
        row_number() OVER (PARTITION BY b.company_key, basis_header, date_text, item, period ORDER BY trade_date) AS day_no
    FROM based b JOIN company_returns p ON p.company_key = b.company_key AND trade_date > base_date
    QUALIFY day_no <= 20
), markets AS (
    SELECT s.market, base_date, s.trade_date, product(1 + market_return) AS market_growth
    FROM (SELECT DISTINCT market, base_date, trade_date FROM followed) s
    JOIN market_returns m ON m.market = s.market AND m.trade_date > base_date AND m.trade_date <= s.trade_date
    GROUP BY ALL
)
SELECT
    item, period, outcome, day_no::INT AS day_no, count(*) AS events, avg(growth) AS mean_growth,
    avg(growth / market_growth) AS mean_relative_growth
FROM followed JOIN markets USING (market, base_date, trade_date)
GROUP BY ALL
