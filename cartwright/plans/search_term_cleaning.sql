-- The cleaned search term of every cart-add call: control runs and Unicode whitespace runs to one
-- space, spaces trimmed, first 128 code points; absent, null, list or object gives ''.
WITH h AS (SELECT DISTINCT * FROM hook_events),
r AS (
  SELECT *,
         CASE WHEN contains(route, '.') THEN regexp_extract(route, '^(.*)\.[^.]*$', 1)
              ELSE regexp_extract(route, '^(.*)/[^/]*$', 1) END AS path,
         lower(CASE WHEN contains(route, '.') THEN string_split(route, '.')[-1]
                    ELSE string_split(route, '/')[-1] END) AS method,
         CAST(json_extract(args, '$.ns_q') AS VARCHAR) AS jq
  FROM h),
t AS (
  SELECT shop_id, seq,
         CASE WHEN json_type(jq) = 'VARCHAR' THEN json_extract_string(jq, '$')
              WHEN json_type(jq) = 'BOOLEAN' THEN CASE WHEN jq = 'true' THEN '1' ELSE '' END
              WHEN json_type(jq) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN jq
              ELSE '' END AS raw
  FROM r WHERE ends_with(path, 'checkout/cart') AND method = 'add')
SELECT shop_id, seq,
       substring(trim(regexp_replace(regexp_replace(raw, '[\x00-\x1F\x7F]+', ' ', 'g'),
                                     '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+',
                                     ' ', 'g'), ' '), 1, 128) AS q
FROM t
