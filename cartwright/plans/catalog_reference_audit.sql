-- Broken references in the catalogue tables, one row per finding.
WITH s AS (
  SELECT shop_id, key, arg_max(value, setting_id) AS value
  FROM shop_setting WHERE store_id = 0 GROUP BY shop_id, key),
ctx AS (
  SELECT sh.shop_id,
         coalesce(nullif(max(CASE WHEN key = 'config_language_catalog' THEN value END), ''),
                  nullif(max(CASE WHEN key = 'config_language' THEN value END), '')) AS locale
  FROM (SELECT DISTINCT shop_id FROM shop_setting) sh LEFT JOIN s ON s.shop_id = sh.shop_id
  GROUP BY sh.shop_id),
shops AS (SELECT shop_id FROM shop_setting UNION SELECT shop_id FROM languages),
matched AS (
  SELECT l.shop_id, min(l.language_id) AS mid FROM languages l JOIN ctx ON ctx.shop_id = l.shop_id
  WHERE ctx.locale <> '' AND lower(rtrim(ctx.locale, ' ')) = lower(rtrim(l.code, ' ')) GROUP BY l.shop_id),
lowest AS (SELECT shop_id, min(language_id) AS lid FROM languages GROUP BY shop_id),
sl AS (
  SELECT shops.shop_id, CAST(coalesce(matched.mid, lowest.lid, 1) AS INTEGER) AS language_id
  FROM shops LEFT JOIN matched ON matched.shop_id = shops.shop_id LEFT JOIN lowest ON lowest.shop_id = shops.shop_id),
pk AS (SELECT DISTINCT shop_id, product_id FROM product),
names AS (SELECT DISTINCT c.shop_id, c.category_id FROM category_description c
          JOIN sl ON sl.shop_id = c.shop_id AND sl.language_id = c.language_id),
descs AS (SELECT DISTINCT d.shop_id, d.product_id FROM product_description d
          JOIN sl ON sl.shop_id = d.shop_id AND sl.language_id = d.language_id)
SELECT DISTINCT * FROM (
  SELECT p.shop_id, 'missing_manufacturer' AS issue, p.product_id, p.manufacturer_id AS ref_id
  FROM product p WHERE p.manufacturer_id > 0 AND NOT EXISTS (
    SELECT 1 FROM manufacturer m WHERE m.shop_id = p.shop_id AND m.manufacturer_id = p.manufacturer_id)
  UNION ALL
  SELECT p.shop_id, 'missing_parent', p.product_id, p.master_id
  FROM product p WHERE p.master_id > 0 AND NOT EXISTS (
    SELECT 1 FROM pk WHERE pk.shop_id = p.shop_id AND pk.product_id = p.master_id)
  UNION ALL
  SELECT pk.shop_id, 'missing_description', pk.product_id, CAST(sl.language_id AS BIGINT)
  FROM pk LEFT JOIN sl ON sl.shop_id = pk.shop_id
  WHERE NOT EXISTS (SELECT 1 FROM descs WHERE descs.shop_id = pk.shop_id AND descs.product_id = pk.product_id)
  UNION ALL
  SELECT l.shop_id, 'missing_category_name', l.product_id, l.category_id
  FROM product_to_category l WHERE NOT EXISTS (
    SELECT 1 FROM names n WHERE n.shop_id = l.shop_id AND n.category_id = l.category_id)
  UNION ALL
  SELECT l.shop_id, 'unknown_product', l.product_id, l.category_id
  FROM product_to_category l WHERE NOT EXISTS (
    SELECT 1 FROM pk WHERE pk.shop_id = l.shop_id AND pk.product_id = l.product_id))
