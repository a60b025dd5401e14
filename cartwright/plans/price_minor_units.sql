-- Catalogue price in minor units of the shop currency (0 for JPY, KRW; 3 for KWD, BHD; else 2), half up.
WITH s AS (
  SELECT shop_id, arg_max(value, setting_id) AS value
  FROM shop_setting WHERE store_id = 0 AND key = 'config_currency' GROUP BY shop_id),
ctx AS (
  SELECT sh.shop_id, CASE WHEN s.value IS NOT NULL AND s.value <> '' THEN s.value ELSE 'USD' END AS currency
  FROM (SELECT DISTINCT shop_id FROM shop_setting) sh LEFT JOIN s ON s.shop_id = sh.shop_id),
p AS (
  SELECT p.shop_id, p.product_id, p.price, ctx.currency,
         CASE WHEN upper(trim(ctx.currency, ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11))) IN ('JPY', 'KRW') THEN 0
              WHEN upper(trim(ctx.currency, ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11))) IN ('KWD', 'BHD') THEN 3
              ELSE 2 END AS exponent
  FROM product p LEFT JOIN ctx ON ctx.shop_id = p.shop_id)
SELECT shop_id, product_id,
       CAST(round(price * CAST(CASE exponent WHEN 0 THEN 1 WHEN 3 THEN 1000 ELSE 100 END AS DECIMAL(4, 0)), 0) AS BIGINT) AS minor,
       currency, CAST(exponent AS INTEGER) AS exponent
FROM p
