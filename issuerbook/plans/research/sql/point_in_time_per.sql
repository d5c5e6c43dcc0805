WITH cells AS (
    SELECT * FROM usable_cells
    WHERE feed = 'indicator' AND period = '연환산' AND item = '주당순이익(EPS,개별)' AND date_text <> '월'
)
SELECT
    company_key, trade_date, close_price, value AS eps, date_text AS eps_date_text,
    CASE WHEN close_price > 0 AND value > 0 THEN close_price / value END AS per
FROM price_history p LEFT JOIN cells c ON c.code = p.code AND c.fetched_at < p.trade_date::TIMESTAMP
QUALIFY row_number() OVER (PARTITION BY company_key, trade_date ORDER BY date_text DESC, c.fetched_at DESC, row_id) = 1
