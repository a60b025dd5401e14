-- First non-empty of the secure and plain store-0 URLs, less a trailing '/admin...' segment.
WITH s AS (
  SELECT shop_id, key, arg_max(value, setting_id) AS value
  FROM shop_setting WHERE store_id = 0 AND key IN ('config_ssl', 'config_url') GROUP BY shop_id, key),
p AS (
  SELECT sh.shop_id,
         coalesce(nullif(max(CASE WHEN key = 'config_ssl' THEN value END), ''),
                  nullif(max(CASE WHEN key = 'config_url' THEN value END), ''), '') AS u
  FROM (SELECT DISTINCT shop_id FROM shop_setting) sh LEFT JOIN s ON s.shop_id = sh.shop_id
  GROUP BY sh.shop_id)
SELECT shop_id,
       regexp_replace(regexp_replace(regexp_replace(u, '/+$', ''), '/admin[^/]*/?$', ''), '/+$', '') AS base_url
FROM p
