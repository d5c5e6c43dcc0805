WITH followed AS (
    SELECT v.company_key, v.trade_date, per, pbr, list(p.close_price ORDER BY p.trade_date) AS closes
    FROM company_valuations v
    LEFT JOIN split_adjusted_prices p
        ON p.company_key = v.company_key AND p.trade_date > v.trade_date AND p.close_price > 0 AND isfinite(p.close_price)
    GROUP BY ALL
), ratios AS (
    SELECT trade_date, closes[21] / closes[1] AS growth, unnest(['per', 'pbr']) AS measure, round(unnest([per, pbr]), 6) AS value
    FROM followed
), placed AS (
    SELECT *, 1 + 5 * (rank() OVER (day ORDER BY value) - 1) // count(*) OVER day AS quintile, avg(growth) OVER day AS overall
    FROM ratios WHERE value > 0
    WINDOW day AS (PARTITION BY measure, trade_date)
)
SELECT
    measure, trade_date, quintile::INT AS quintile, count(*) AS companies, count(growth) AS priced,
    avg(growth) AS mean_growth, avg(growth) / any_value(overall) AS relative_growth
FROM placed GROUP BY measure, trade_date, quintile
