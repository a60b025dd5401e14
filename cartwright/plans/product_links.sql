-- Storefront permalink (with the percent-encoded link language when the shop sets one) and
-- absolute image address of every product row, from the shop's store-0 settings.
WITH s AS (
  SELECT shop_id, key, arg_max(value, setting_id) AS value
  FROM shop_setting WHERE store_id = 0 GROUP BY shop_id, key),
p AS (
  SELECT sh.shop_id,
         coalesce(nullif(max(CASE WHEN key = 'config_ssl' THEN value END), ''),
                  nullif(max(CASE WHEN key = 'config_url' THEN value END), ''), '') AS u,
         nullif(max(CASE WHEN key = 'config_language_catalog' THEN value END), '') AS language_code
  FROM (SELECT DISTINCT shop_id FROM shop_setting) sh LEFT JOIN s ON s.shop_id = sh.shop_id
  GROUP BY sh.shop_id),
b AS (
  SELECT shop_id, language_code,
         regexp_replace(regexp_replace(regexp_replace(u, '/+$', ''), '/admin[^/]*/?$', ''), '/+$', '') AS base_url
  FROM p)
SELECT pr.shop_id, pr.product_id,
       coalesce(b.base_url, '') || '/index.php?route=product/product&product_id=' || CAST(pr.product_id AS VARCHAR)
         || CASE WHEN b.language_code IS NOT NULL THEN '&language=' || url_encode(b.language_code) ELSE '' END
         AS permalink,
       CASE WHEN pr.image IS NOT NULL AND trim(pr.image, E' \t\n\r\x0B') <> '' AND trim(pr.image, chr(0) || E' \t\n\r\x0B') <> ''
            THEN coalesce(b.base_url, '') || '/image/' || regexp_replace(pr.image, '^/+', '') END AS image
FROM product pr LEFT JOIN b ON b.shop_id = pr.shop_id
