-- Trimmed, ASCII-upper-cased currency code; valid when three letters A-Z; rate > 0 else 1.
WITH c AS (
  SELECT shop_id, order_id, currency_value,
         translate(trim(currency_code, ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)),
                   'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS currency
  FROM shop_order)
SELECT shop_id, order_id, currency,
       coalesce(regexp_full_match(currency, '[A-Z]{3}'), false) AS valid,
       CAST(CASE WHEN currency_value > 0 THEN currency_value ELSE 1 END AS DECIMAL(15, 8)) AS rate
FROM c
