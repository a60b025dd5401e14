-- Effective module settings per shop: stored non-empty values over the module's defaults,
-- credentials left out.  The defaults are the settings that every shop has.
WITH defaults(key, value) AS (VALUES ('INSTALL_ID', ''), ('SHARE_SEARCH_DATA', '1')),
stored AS (
  SELECT shop_id, upper(substr(key, length('module_searchsync_') + 1)) AS key, arg_max(value, setting_id) AS value
  FROM shop_setting
  WHERE store_id = 0 AND code = 'module_searchsync' AND starts_with(key, 'module_searchsync_')
  GROUP BY 1, 2),
filled AS (
  SELECT s.shop_id, d.key, d.value FROM (SELECT DISTINCT shop_id FROM shop_setting) s CROSS JOIN defaults d)
SELECT coalesce(f.shop_id, st.shop_id) AS shop_id, coalesce(f.key, st.key) AS key,
       coalesce(nullif(st.value, ''), f.value) AS value
FROM filled f FULL OUTER JOIN (SELECT * FROM stored WHERE value <> '') st ON st.shop_id = f.shop_id AND st.key = f.key
WHERE coalesce(f.key, st.key) NOT IN ('SYNC_SECRET', 'SCOPED_SEARCH_KEY', 'EVENTS_TOKEN', 'CONNECT_TOKEN')
