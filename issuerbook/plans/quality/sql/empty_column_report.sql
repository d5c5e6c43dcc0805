SELECT period, flag, measure, count(*) AS slice_rows, count(value) AS filled_rows, count(value) = 0 AS dropped
FROM earnings_series
UNPIVOT INCLUDE NULLS (value FOR measure IN (
    revenue, operating_profit, net_income, operating_margin, net_margin, roe, debt_ratio, quick_ratio,
    reserve_ratio, eps, per, bps, pbr, dps, dividend_yield, payout_ratio
))
GROUP BY ALL
