-- Stored name and description in the shop language (name '' when none) and the brand name.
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
  FROM shops LEFT JOIN matched ON matched.shop_id = shops.shop_id LEFT JOIN lowest ON lowest.shop_id = shops.shop_id)
SELECT p.shop_id, p.product_id, sl.language_id, coalesce(d.name, '') AS name, d.description,
       CASE WHEN coalesce(p.manufacturer_id, 0) <> 0 THEN m.name END AS manufacturer
FROM product p
LEFT JOIN sl ON sl.shop_id = p.shop_id
LEFT JOIN product_description d ON d.shop_id = p.shop_id AND d.product_id = p.product_id AND d.language_id = sl.language_id
LEFT JOIN manufacturer m ON m.shop_id = p.shop_id AND m.manufacturer_id = p.manufacturer_id
