-- Main-store currency (default USD), locale and link language per shop.
WITH s AS (
  SELECT shop_id, key, arg_max(value, setting_id) AS value
  FROM shop_setting WHERE store_id = 0 GROUP BY shop_id, key),
p AS (
  SELECT sh.shop_id,
         max(CASE WHEN key = 'config_currency' THEN value END) AS cur,
         max(CASE WHEN key = 'config_language_catalog' THEN value END) AS cat,
         max(CASE WHEN key = 'config_language' THEN value END) AS lang
  FROM (SELECT DISTINCT shop_id FROM shop_setting) sh LEFT JOIN s ON s.shop_id = sh.shop_id
  GROUP BY sh.shop_id)
SELECT shop_id,
       CASE WHEN cur IS NOT NULL AND cur <> '' THEN cur ELSE 'USD' END AS currency,
       CASE WHEN cat IS NOT NULL AND cat <> '' THEN cat
            WHEN lang IS NOT NULL AND lang <> '' THEN lang END AS locale,
       CASE WHEN cat IS NOT NULL AND cat <> '' THEN cat END AS language_code
FROM p
