WITH factors AS (
    SELECT company_key, trade_date, close_price / lag(close_price) OVER (PARTITION BY company_key ORDER BY trade_date) AS factor
    FROM price_history WHERE close_price > 0
), daily AS (
    SELECT theme, trade_date, count(*) AS members, count(*) FILTER (factor > 1) AS advancers, avg(factor) AS mean_factor
    FROM factors JOIN (SELECT DISTINCT company_key, theme FROM theme_members) USING (company_key)
    WHERE factor IS NOT NULL AND theme IS NOT NULL GROUP BY ALL
)
SELECT *, 100 * product(mean_factor) OVER (PARTITION BY theme ORDER BY trade_date) AS index_level FROM daily
