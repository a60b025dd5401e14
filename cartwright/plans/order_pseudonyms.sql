-- sha256(install_id | 'order' | order_id) per order.
WITH salt AS (
  SELECT shop_id, arg_max(value, setting_id) AS salt
  FROM shop_setting WHERE store_id = 0 AND key = 'module_searchsync_install_id' GROUP BY shop_id)
SELECT o.shop_id, o.order_id,
       sha256(coalesce(salt.salt, '') || '|order|' || CAST(o.order_id AS VARCHAR)) AS order_ref
FROM shop_order o LEFT JOIN salt ON salt.shop_id = o.shop_id
