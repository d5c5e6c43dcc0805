WITH daily AS (
    SELECT
        portal_industry, trade_date, count(*) AS companies,
        sum(coalesce(inst_net, 0) * close_price) AS inst_value, sum(coalesce(foreign_net, 0) * close_price) AS foreign_value
    FROM investor_volume_load JOIN industry_members USING (code) WHERE close_price IS NOT NULL GROUP BY ALL
)
SELECT *, sum(inst_value) OVER so_far AS inst_running, sum(foreign_value) OVER so_far AS foreign_running
FROM daily WINDOW so_far AS (PARTITION BY portal_industry ORDER BY trade_date)
