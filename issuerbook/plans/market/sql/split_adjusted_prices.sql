WITH RECURSIVE closes AS (
    SELECT DISTINCT code, fetched_at, trade_date, close_price FROM price_runs WHERE close_price > 0 AND isfinite(close_price)
), shared AS (
    SELECT code, own.fetched_at, later.fetched_at AS anchor, later.close_price / own.close_price AS step
    FROM closes own JOIN closes later USING (code, trade_date)
    WHERE later.fetched_at > own.fetched_at
    QUALIFY row_number() OVER (PARTITION BY code, own.fetched_at ORDER BY trade_date DESC, later.fetched_at DESC) = 1
), links AS (
    SELECT
        code, fetched_at, coalesce(step, 1) AS step,
        coalesce(anchor, lead(fetched_at) OVER (PARTITION BY code ORDER BY fetched_at)) AS anchor
    FROM (SELECT DISTINCT code, fetched_at FROM price_runs) LEFT JOIN shared USING (code, fetched_at)
), factors AS (
    SELECT code, fetched_at, 1::DOUBLE AS factor FROM links WHERE anchor IS NULL
    UNION ALL
    SELECT links.code, links.fetched_at, factor * step
    FROM links JOIN factors ON factors.code = links.code AND factors.fetched_at = links.anchor
)
SELECT
    company_key, trade_date, factor, open_price * factor AS open_price, high_price * factor AS high_price,
    low_price * factor AS low_price, close_price * factor AS close_price
FROM price_history JOIN factors USING (code, fetched_at)
