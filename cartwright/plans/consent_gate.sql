-- Per shop: sharing (unless stored '0'), connection (key id and secret non-empty), stage flags.
WITH s AS (
  SELECT shop_id, key, arg_max(value, setting_id) AS value
  FROM shop_setting WHERE store_id = 0 AND code = 'module_searchsync' GROUP BY shop_id, key),
p AS (
  SELECT sh.shop_id,
         max(CASE WHEN key = 'module_searchsync_share_search_data' THEN value END) AS share_v,
         max(CASE WHEN key = 'module_searchsync_sync_secret' THEN value END) AS secret,
         max(CASE WHEN key = 'module_searchsync_sync_key_id' THEN value END) AS key_id
  FROM (SELECT DISTINCT shop_id FROM shop_setting) sh LEFT JOIN s ON s.shop_id = sh.shop_id
  GROUP BY sh.shop_id),
f AS (
  SELECT shop_id, coalesce(share_v <> '0', true) AS share,
         coalesce(secret <> '', false) AND coalesce(key_id <> '', false) AS connected
  FROM p)
SELECT shop_id, share, connected, share AS capture_allowed, share AS confirm_allowed,
       share AND connected AS report_allowed, connected AS catalog_allowed
FROM f
