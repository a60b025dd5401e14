-- Missing, extra and blank category names of each non-source shop language.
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
others AS (SELECT DISTINCT l.shop_id, l.language_id FROM languages l JOIN sl ON sl.shop_id = l.shop_id
           WHERE l.language_id <> sl.language_id),
keys AS (SELECT DISTINCT c.shop_id, c.category_id FROM category_description c
         JOIN sl ON sl.shop_id = c.shop_id AND sl.language_id = c.language_id),
rows_ AS (SELECT c.* FROM category_description c JOIN others o ON o.shop_id = c.shop_id AND o.language_id = c.language_id)
SELECT DISTINCT * FROM (
  SELECT k.shop_id, o.language_id, k.category_id, 'missing' AS finding
  FROM keys k JOIN others o ON o.shop_id = k.shop_id
  WHERE NOT EXISTS (SELECT 1 FROM rows_ r WHERE r.shop_id = k.shop_id AND r.language_id = o.language_id
                    AND r.category_id = k.category_id)
  UNION ALL
  SELECT r.shop_id, r.language_id, r.category_id, 'extra' FROM rows_ r
  WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.shop_id = r.shop_id AND k.category_id = r.category_id)
  UNION ALL
  SELECT r.shop_id, r.language_id, r.category_id, 'blank' FROM rows_ r
  WHERE trim(coalesce(r.name, ''), ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)) = '')
