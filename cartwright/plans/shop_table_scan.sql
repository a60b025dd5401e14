-- Layout per shop: v4 when the main store's settings hold config_language_catalog.
WITH v4 AS (SELECT DISTINCT shop_id FROM shop_setting WHERE store_id = 0 AND key = 'config_language_catalog')
SELECT s.shop_id,
       CASE WHEN v4.shop_id IS NOT NULL THEN 'v4' ELSE 'v3' END AS layout,
       v4.shop_id IS NOT NULL AS has_variants,
       CASE WHEN v4.shop_id IS NOT NULL THEN 'product_discount' ELSE 'product_special' END AS specials_source,
       CASE WHEN v4.shop_id IS NOT NULL THEN 'table' ELSE 'column' END AS views_source
FROM (SELECT DISTINCT shop_id FROM shop_setting) s LEFT JOIN v4 ON v4.shop_id = s.shop_id
