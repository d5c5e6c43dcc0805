WITH holdings AS (
    SELECT DISTINCT company_key, label, item_name, portal_industry
    FROM description_details JOIN industry_members USING (company_key)
    WHERE item_name <> ''
), linked AS (
    SELECT
        item_name, maker.company_key AS supplier, buyer.company_key AS buyer,
        maker.portal_industry AS supplier_industry, buyer.portal_industry AS buyer_industry,
        count(*) OVER (PARTITION BY maker.portal_industry, buyer.portal_industry, item_name) AS item_links
    FROM holdings maker JOIN holdings buyer USING (item_name)
    WHERE maker.label = '주요제품' AND buyer.label = '원재료' AND maker.company_key <> buyer.company_key
)
SELECT
    supplier_industry, buyer_industry, count(*) AS links, count(DISTINCT item_name) AS items,
    count(DISTINCT supplier) AS suppliers, count(DISTINCT buyer) AS buyers,
    first(item_name ORDER BY item_links DESC, item_name) AS top_item
FROM linked GROUP BY ALL
