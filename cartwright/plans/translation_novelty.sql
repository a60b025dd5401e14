-- Non-source shop languages with a category name that differs from the source language.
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
src AS (
  SELECT shops.shop_id, coalesce(matched.mid, lowest.lid, 1) AS source
  FROM shops LEFT JOIN matched ON matched.shop_id = shops.shop_id LEFT JOIN lowest ON lowest.shop_id = shops.shop_id),
others AS (
  SELECT DISTINCT l.shop_id, l.language_id FROM languages l JOIN src ON src.shop_id = l.shop_id
  WHERE l.language_id <> src.source),
source_names AS (
  SELECT c.shop_id, c.category_id, c.name FROM category_description c JOIN src
  ON src.shop_id = c.shop_id AND c.language_id = src.source)
SELECT DISTINCT c.shop_id, c.language_id
FROM category_description c
JOIN others o ON o.shop_id = c.shop_id AND o.language_id = c.language_id
LEFT JOIN source_names sn ON sn.shop_id = c.shop_id AND sn.category_id = c.category_id
WHERE sn.name IS NULL OR sn.name IS DISTINCT FROM c.name
