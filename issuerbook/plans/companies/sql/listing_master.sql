WITH filing AS (
    SELECT * FROM listing_sheets WHERE sheet = 'filing'
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY row_id) = 1
), exchange AS (
    SELECT *, ltrim(split_part(@trim(industry_code), '.', 1), '0') AS digits
    FROM listing_sheets WHERE sheet IN ('KOSPI', 'KOSDAQ')
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY row_id) = 1
)
SELECT
    e.sheet || code AS company_key, code, f.name, e.sheet AS market, f.industry,
    CASE WHEN regexp_full_match(@trim(e.industry_code), '[0-9]+([.]0)?')
        THEN repeat('0', 6 - length(digits)) || digits END AS industry_code,
    replace(replace(f.main_products, ',', ', '), '  ', ' ') AS main_products,
    f.listed_on, f.fiscal_month, f.region,
    @number(e.shares) AS shares, @number(e.capital) AS capital, @number(e.par_value) AS par_value, e.currency
FROM filing f JOIN exchange e USING (code)
